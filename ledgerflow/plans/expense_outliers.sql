-- Expenses above 10 times the supplier's median, from 10 expenses on (DuckDB)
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
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY proveedor, moneda ORDER BY monto) AS n, count(*) OVER (PARTITION BY proveedor, moneda) AS todos FROM e
),
q AS (
    SELECT proveedor, moneda, CAST(sum(monto) / count(*) AS DECIMAL(18,3)) AS mediana
    FROM r WHERE todos >= 10 AND n IN ((todos + 1) // 2, todos // 2 + 1) GROUP BY 1, 2
)
SELECT e.*, mediana, CAST(monto AS DOUBLE) / CAST(mediana AS DOUBLE) AS veces
FROM e JOIN q ON e.proveedor = q.proveedor AND e.moneda IS NOT DISTINCT FROM q.moneda WHERE monto > 10 * mediana
