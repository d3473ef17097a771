-- Every invoice aged at every month end (DuckDB)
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
i AS (
    SELECT invoice_id, trim(moneda, ws.c) AS moneda, TRY_CAST(trim(monto, ws.c) AS DECIMAL(18,2)) AS monto, TRY_CAST(trim(fecha, ws.c) AS DATE) AS fecha,
           coalesce(trim(estado, ws.c) = 'Pagada', false) AS pagada,
           CASE WHEN coalesce(trim(fecha_vencimiento, ws.c), '') = '' THEN TRY_CAST(trim(fecha, ws.c) AS DATE) + coalesce(
                    CASE WHEN regexp_full_match(trim(dias_credito, ws.c), '-?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(trim(dias_credito, ws.c) AS DECIMAL(38,10))) AS INTEGER) END, 30)
                WHEN regexp_full_match(trim(fecha_vencimiento, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(fecha_vencimiento, ws.c) AS DATE) END AS vence
    FROM (SELECT DISTINCT * FROM ventas), ws
),
m AS (
    SELECT last_day(CAST(d AS DATE)) AS fin_mes
    FROM (SELECT min(fecha) AS lo, max(fecha) AS hi FROM i), unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS t(d)
),
d AS (SELECT documento, min(fecha) AS pago FROM b WHERE origen = 'Ventas' GROUP BY 1),
p AS (
    -- payments of an invoice up to each month end
    SELECT invoice_id, fin_mes, sum(monto) AS pagado FROM pagos, m WHERE fecha <= fin_mes GROUP BY 1, 2
),
o AS (
    SELECT m.fin_mes, i.moneda, coalesce(m.fin_mes - i.vence, 0) AS dias,
           CASE WHEN i.pagada THEN i.monto ELSE i.monto - coalesce(p.pagado, 0) END AS saldo
    FROM i JOIN m ON i.fecha <= m.fin_mes LEFT JOIN d ON i.invoice_id = d.documento
           LEFT JOIN p ON i.invoice_id = p.invoice_id AND m.fin_mes = p.fin_mes
    WHERE NOT i.pagada OR m.fin_mes < d.pago
)
SELECT fin_mes, moneda,
       CASE WHEN dias <= 0 THEN 'No vencido' WHEN dias <= 30 THEN '1-30' WHEN dias <= 60 THEN '31-60' WHEN dias <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS facturas, CAST(sum(saldo) AS DECIMAL(38,2)) AS saldo
FROM o GROUP BY 1, 2, 3
