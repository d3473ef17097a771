-- Expected bank balance for the six months after 2025-12-31 (DuckDB)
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
r AS (
    SELECT trim(moneda, ws.c) AS moneda, TRY_CAST(trim(saldo, ws.c) AS DECIMAL(18,2)) AS saldo,
           CASE WHEN regexp_full_match(trim(fecha_vencimiento, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(fecha_vencimiento, ws.c) AS DATE) END AS vence
    FROM cxc, ws
),
k AS (
    SELECT * FROM (
        SELECT c.*, least(CAST(m AS DATE) + (dia_cobro - 1), last_day(CAST(m AS DATE))) AS fecha
        FROM (SELECT *, greatest(inicio, DATE '2026-01-01') AS lo, least(coalesce(fin, DATE '2026-06-30'), DATE '2026-06-30') AS hi FROM contratos) c,
             unnest(generate_series(date_trunc('month', c.lo), date_trunc('month', c.hi), INTERVAL 1 MONTH)) AS t(m)
        WHERE c.lo <= c.hi
    ) WHERE fecha BETWEEN lo AND hi
),
f AS (
    SELECT moneda, strftime(vence, '%Y-%m') AS anio_mes, saldo AS cobros, 0 AS ingresos, 0 AS gastos FROM r
    UNION ALL
    SELECT trim(moneda, ws.c), strftime(fecha, '%Y-%m'), 0, CASE tipo WHEN 'Ingreso' THEN monto ELSE 0 END, CASE tipo WHEN 'Gasto' THEN monto ELSE 0 END FROM k, ws
),
t AS (
    SELECT c.moneda, x.anio_mes, coalesce(sum(cobros), 0) AS cobros, coalesce(sum(ingresos), 0) AS ingresos, coalesce(sum(gastos), 0) AS gastos
    FROM (SELECT moneda FROM b UNION SELECT moneda FROM r UNION SELECT trim(moneda, ws.c) FROM contratos, ws) c
    CROSS JOIN (SELECT '2026-0' || n AS anio_mes FROM range(1, 7) AS s(n)) x
    LEFT JOIN f ON f.moneda IS NOT DISTINCT FROM c.moneda AND f.anio_mes = x.anio_mes GROUP BY 1, 2
)
SELECT moneda, anio_mes, CAST(cobros AS DECIMAL(38,2)) AS cobros, CAST(ingresos AS DECIMAL(38,2)) AS ingresos_fijos,
       CAST(gastos AS DECIMAL(38,2)) AS gastos_fijos, CAST(cobros + ingresos - gastos AS DECIMAL(38,2)) AS neto,
       CAST(coalesce((SELECT sum(monto) FROM b WHERE b.moneda IS NOT DISTINCT FROM t.moneda AND fecha <= DATE '2025-12-31'), 0)
            + sum(cobros + ingresos - gastos) OVER (PARTITION BY moneda ORDER BY anio_mes) AS DECIMAL(38,2)) AS saldo
FROM t
