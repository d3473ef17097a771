-- Expenses within 7 days after an equal one (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
e AS (
    SELECT DISTINCT expense_id, TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha, trim(proveedor, ws.c) AS proveedor, trim(moneda, ws.c) AS moneda,
           TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) AS monto
    FROM gastos, ws WHERE TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) > 0 AND trim(proveedor, ws.c) <> ''
)
SELECT expense_id, fecha, proveedor, moneda, monto, anterior_id, CAST(fecha - antes AS INTEGER) AS dias_entre
FROM (
    SELECT e.*, lag(expense_id) OVER w AS anterior_id, lag(fecha) OVER w AS antes FROM e
    WINDOW w AS (PARTITION BY proveedor, moneda, monto ORDER BY fecha, expense_id)
) WHERE anterior_id <> expense_id AND fecha - antes <= 7
