-- Expected bank ledger with ids in posting order (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
v AS (
    SELECT ventas.*,
           CASE WHEN regexp_full_match(trim(ventas.fecha, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(ventas.fecha, ws.c), '%Y-%m-%d')::DATE END AS p_fecha,
           CASE WHEN regexp_full_match(trim(ventas.monto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ventas.monto, ws.c) AS DECIMAL(18,2)) END AS p_monto,
           CASE WHEN regexp_full_match(trim(ventas.subtotal, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ventas.subtotal, ws.c) AS DECIMAL(18,2)) END AS p_subtotal,
           CASE WHEN regexp_full_match(trim(ventas.impuesto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ventas.impuesto, ws.c) AS DECIMAL(18,2)) END AS p_impuesto,
           trim(ventas.invoice_id, ws.c) AS s_invoice_id,
           trim(ventas.cliente, ws.c) AS s_cliente,
           trim(ventas.categoria, ws.c) AS s_categoria,
           trim(ventas.producto, ws.c) AS s_producto,
           trim(ventas.estado, ws.c) AS s_estado,
           trim(ventas.moneda, ws.c) AS s_moneda,
           trim(ventas.metodo_pago, ws.c) AS s_metodo_pago,
           trim(ventas.dias_credito, ws.c) AS s_dias_credito,
           trim(ventas.fecha_vencimiento, ws.c) AS s_fecha_vencimiento,
           CASE WHEN regexp_full_match(trim(ventas.fecha_vencimiento, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(ventas.fecha_vencimiento, ws.c), '%Y-%m-%d')::DATE END AS p_fecha_vencimiento
    FROM ventas, ws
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
),
monthly_fees AS (
    SELECT make_date(year(m), month(m), 25) AS fecha, 'Comisión bancaria mensual' AS descripcion,
           'Gasto' AS tipo, 'USD' AS moneda, CAST(-15.00 AS DECIMAL(18,2)) AS monto
    FROM (SELECT DISTINCT date_trunc('month', p_fecha)::DATE AS m FROM v WHERE p_fecha IS NOT NULL)
),
paid AS (
    SELECT *, 'Depósito ' || coalesce(s_cliente, '') || ' (' || invoice_id || ')' AS dep,
           TRY_CAST(nullif(regexp_extract(invoice_id, '^F-([0-9]+)', 1), '') AS DECIMAL(38,0)) AS num
    FROM (SELECT DISTINCT * FROM v WHERE s_estado = 'Pagada')
)
SELECT 'B-' || CAST(8999 + row_number() OVER (
           ORDER BY grp, fecha ASC NULLS LAST, num ASC NULLS LAST, idesc ASC NULLS LAST, imonto ASC NULLS LAST,
                    leg, descripcion ASC NULLS LAST, monto ASC NULLS LAST, moneda ASC NULLS LAST) AS VARCHAR) AS move_id,
       fecha, descripcion, tipo, moneda, monto
FROM (
    SELECT 1 AS grp, num, dep AS idesc, p_monto AS imonto, 0 AS leg, p_fecha AS fecha, dep AS descripcion,
           'Ingreso' AS tipo, s_moneda AS moneda, p_monto AS monto
    FROM paid
    UNION ALL
    SELECT 1, num, dep, p_monto, 1, p_fecha, 'Comisión tarjeta ' || invoice_id, 'Gasto', s_moneda,
           CAST(round(-(p_monto * 0.02), 2) AS DECIMAL(18,2))
    FROM paid WHERE s_metodo_pago = 'Tarjeta'
    UNION ALL
    SELECT 2, TRY_CAST(nullif(regexp_extract(expense_id, '^G-([0-9]+)', 1), '') AS DECIMAL(38,0)),
           NULL, NULL, 0, fecha, descripcion, tipo, moneda, monto
    FROM payments
    UNION ALL
    SELECT 3, NULL, NULL, NULL, 0, fecha, descripcion, tipo, moneda, monto FROM monthly_fees
)
