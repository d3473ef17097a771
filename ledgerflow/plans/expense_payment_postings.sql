-- Bank payments implied by expenses (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
g AS (
    SELECT gastos.*,
           CASE WHEN regexp_full_match(trim(gastos.fecha, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(gastos.fecha, ws.c), '%Y-%m-%d')::DATE END AS p_fecha,
           CASE WHEN regexp_full_match(trim(gastos.monto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(gastos.monto, ws.c) AS DECIMAL(18,2)) END AS p_monto,
           trim(gastos.expense_id, ws.c) AS s_expense_id,
           trim(gastos.proveedor, ws.c) AS s_proveedor,
           trim(gastos.concepto, ws.c) AS s_concepto,
           trim(gastos.categoria, ws.c) AS s_categoria,
           trim(gastos.moneda, ws.c) AS s_moneda,
           trim(gastos.metodo_pago, ws.c) AS s_metodo_pago
    FROM gastos, ws
),
payments AS (
    SELECT expense_id, p_fecha AS fecha,
           'Pago ' || coalesce(s_proveedor, '') || ' (' || expense_id || ')' AS descripcion,
           'Gasto' AS tipo, s_moneda AS moneda, CAST(-p_monto AS DECIMAL(18,2)) AS monto
    FROM (SELECT DISTINCT * FROM g)
)
SELECT * FROM payments
