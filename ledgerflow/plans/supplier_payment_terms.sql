-- Days from expense to first bank payment per supplier (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
b AS (
    -- one bank movement per move_id: the earliest delivery
    SELECT TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha, trim(descripcion, ws.c) AS texto, trim(moneda, ws.c) AS moneda, TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) AS monto,
           regexp_extract(trim(descripcion, ws.c), '\(([^(]*)\)$', 1) AS documento,
           CASE WHEN NOT regexp_matches(trim(descripcion, ws.c), '\([^(]*\)$') THEN NULL
                WHEN starts_with(trim(descripcion, ws.c), 'Depósito ') THEN 'Ventas'
                WHEN starts_with(trim(descripcion, ws.c), 'Pago ') THEN 'Gastos' END AS origen
    FROM (SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY recibido) AS rn FROM banco), ws WHERE rn = 1
),
e AS (SELECT DISTINCT expense_id, trim(proveedor, ws.c) AS proveedor, TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha FROM gastos, ws),
d AS (SELECT documento, min(fecha) AS pago FROM b WHERE origen = 'Gastos' GROUP BY 1)
SELECT proveedor, count(*) AS gastos, count(pago) AS pagados, avg(pago - fecha) AS dias_promedio,
       CAST(min(pago - fecha) AS INTEGER) AS dias_min, CAST(max(pago - fecha) AS INTEGER) AS dias_max
FROM e LEFT JOIN d ON e.expense_id = d.documento GROUP BY 1
