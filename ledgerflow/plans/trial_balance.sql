-- Debits, credits and balance per account and month (DuckDB)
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
v AS (SELECT TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha, trim(moneda, ws.c) AS moneda, TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) AS monto, coalesce(TRY_CAST(trim(impuesto, ws.c) AS DECIMAL(18,2)), 0) AS impuesto
      FROM (SELECT DISTINCT * FROM ventas), ws),
g AS (SELECT TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha, trim(moneda, ws.c) AS moneda, TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) AS monto FROM (SELECT DISTINCT * FROM gastos), ws),
a AS (
    SELECT fecha, moneda, 'Clientes' AS cuenta, monto AS importe FROM v
    UNION ALL SELECT fecha, moneda, 'IVA', -impuesto FROM v
    UNION ALL SELECT fecha, moneda, 'Ventas', impuesto - monto FROM v
    UNION ALL SELECT fecha, moneda, 'Gastos', monto FROM g
    UNION ALL SELECT fecha, moneda, 'Proveedores', -monto FROM g
    UNION ALL SELECT fecha, moneda, 'Banco', monto FROM b
    UNION ALL SELECT fecha, moneda, CASE origen WHEN 'Ventas' THEN 'Clientes' WHEN 'Gastos' THEN 'Proveedores' ELSE 'Comisiones Bancarias' END, -monto FROM b
),
s AS (
    SELECT moneda, strftime(CAST(m AS DATE), '%Y-%m') AS anio_mes
    FROM (SELECT moneda, min(fecha) AS lo, max(fecha) AS hi FROM a GROUP BY 1),
         unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS t(m)
),
t AS (
    SELECT c.moneda, c.cuenta, s.anio_mes, coalesce(sum(importe) FILTER (WHERE importe > 0), 0) AS debe,
           coalesce(-sum(importe) FILTER (WHERE importe < 0), 0) AS haber
    FROM (SELECT DISTINCT moneda, cuenta FROM a) c JOIN s ON c.moneda IS NOT DISTINCT FROM s.moneda
         LEFT JOIN a ON a.moneda IS NOT DISTINCT FROM c.moneda AND a.cuenta = c.cuenta AND strftime(a.fecha, '%Y-%m') = s.anio_mes
    GROUP BY 1, 2, 3
)
SELECT moneda, cuenta, anio_mes, CAST(debe AS DECIMAL(38,2)) AS debe, CAST(haber AS DECIMAL(38,2)) AS haber,
       CAST(sum(debe - haber) OVER (PARTITION BY moneda, cuenta ORDER BY anio_mes) AS DECIMAL(38,2)) AS saldo
FROM t
