-- Contract charges without enough documents in their month (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
k AS (
    SELECT * FROM (
        SELECT c.*, least(CAST(m AS DATE) + (dia_cobro - 1), last_day(CAST(m AS DATE))) AS fecha
        FROM (SELECT *, greatest(inicio, DATE '2023-01-01') AS lo, least(coalesce(fin, DATE '2025-12-31'), DATE '2025-12-31') AS hi FROM contratos) c,
             unnest(generate_series(date_trunc('month', c.lo), date_trunc('month', c.hi), INTERVAL 1 MONTH)) AS t(m)
        WHERE c.lo <= c.hi
    ) WHERE fecha BETWEEN lo AND hi
),
g AS (
    SELECT tipo, trim(entidad, ws.c) AS entidad, trim(concepto, ws.c) AS concepto, trim(moneda, ws.c) AS moneda,
           strftime(fecha, '%Y-%m') AS anio_mes, count(*) AS cargos, sum(monto) AS esperado
    FROM k, ws GROUP BY 1, 2, 3, 4, 5
),
d AS (
    SELECT 'Ingreso' AS tipo, invoice_id AS documento, trim(cliente, ws.c) AS entidad, trim(producto, ws.c) AS texto,
           trim(moneda, ws.c) AS moneda, strftime(TRY_CAST(trim(fecha, ws.c) AS DATE), '%Y-%m') AS anio_mes FROM ventas, ws WHERE TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) > 0
    UNION ALL
    SELECT 'Gasto', expense_id, trim(proveedor, ws.c), trim(concepto, ws.c), trim(moneda, ws.c), strftime(TRY_CAST(trim(fecha, ws.c) AS DATE), '%Y-%m')
    FROM gastos, ws WHERE TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) > 0
)
SELECT g.tipo, g.entidad, g.concepto, g.moneda, g.anio_mes, cargos, count(DISTINCT documento) AS documentos,
       cargos - count(DISTINCT documento) AS faltantes, CAST(esperado AS DECIMAL(38,2)) AS esperado
FROM g LEFT JOIN d ON g.tipo = d.tipo AND g.entidad = d.entidad AND g.moneda = d.moneda AND g.anio_mes = d.anio_mes
     AND (d.texto = g.concepto OR starts_with(d.texto, g.concepto || ' - '))
GROUP BY g.tipo, g.entidad, g.concepto, g.moneda, g.anio_mes, cargos, esperado HAVING count(DISTINCT documento) < cargos
