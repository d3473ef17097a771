-- Dollar movements of fourth quarters by year, category and counterparty (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
mov AS (
    SELECT TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha, 'Ingreso' AS tipo, trim(cliente, ws.c) AS entidad, trim(categoria, ws.c) AS categoria,
           trim(moneda, ws.c) AS moneda, abs(TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2))) AS monto FROM ventas, ws
    UNION ALL
    SELECT TRY_CAST(trim(fecha, ws.c) AS DATE), 'Gasto', trim(proveedor, ws.c), trim(categoria, ws.c), trim(moneda, ws.c), abs(TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2))) FROM gastos, ws
)
SELECT CAST(year(fecha) AS INTEGER) AS anio, categoria, entidad,
       CAST(coalesce(sum(monto) FILTER (WHERE tipo = 'Ingreso'), 0) AS DECIMAL(38,2)) AS ingreso,
       CAST(coalesce(sum(monto) FILTER (WHERE tipo = 'Gasto'), 0) AS DECIMAL(38,2)) AS gasto,
       CAST(sum(CASE tipo WHEN 'Ingreso' THEN monto ELSE -monto END) AS DECIMAL(38,2)) AS utilidad, count(*) AS movimientos
FROM mov WHERE moneda = 'USD' AND quarter(fecha) = 4 GROUP BY 1, 2, 3
