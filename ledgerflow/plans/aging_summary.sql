-- Invoices, balance and share per bucket and currency (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
c AS (
    SELECT cxc.*,
           CASE WHEN regexp_full_match(trim(cxc.fecha_emision, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(cxc.fecha_emision, ws.c), '%Y-%m-%d')::DATE END AS p_fecha_emision,
           CASE WHEN regexp_full_match(trim(cxc.fecha_vencimiento, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(cxc.fecha_vencimiento, ws.c), '%Y-%m-%d')::DATE END AS p_fecha_vencimiento,
           CASE WHEN regexp_full_match(trim(cxc.monto_factura, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cxc.monto_factura, ws.c) AS DECIMAL(18,2)) END AS p_monto_factura,
           CASE WHEN regexp_full_match(trim(cxc.pagado, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cxc.pagado, ws.c) AS DECIMAL(18,2)) END AS p_pagado,
           CASE WHEN regexp_full_match(trim(cxc.saldo, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cxc.saldo, ws.c) AS DECIMAL(18,2)) END AS p_saldo,
           trim(cxc.cliente, ws.c) AS s_cliente,
           trim(cxc.moneda, ws.c) AS s_moneda
    FROM cxc, ws
),
aged AS (
    -- every receivable aged at 2025-12-31
    SELECT invoice_id, cliente, moneda, fecha_vencimiento, monto_factura, pagado, saldo, dias_vencidos,
           CASE WHEN dias_vencidos <= 0 THEN 'No vencido' WHEN dias_vencidos <= 30 THEN '1-30' WHEN dias_vencidos <= 60 THEN '31-60' WHEN dias_vencidos <= 90 THEN '61-90' ELSE '90+' END AS bucket
    FROM (
        SELECT invoice_id, s_cliente AS cliente, s_moneda AS moneda, p_fecha_vencimiento AS fecha_vencimiento,
               p_monto_factura AS monto_factura, p_pagado AS pagado, p_saldo AS saldo,
               CAST(coalesce(datediff('day', p_fecha_vencimiento, DATE '2025-12-31'), 0) AS INTEGER) AS dias_vencidos
        FROM c
    )
)
SELECT moneda, bucket, count(*) AS facturas, CAST(sum(saldo) AS DECIMAL(38,2)) AS saldo,
       CASE WHEN sum(sum(saldo)) OVER (PARTITION BY moneda) <> 0
            THEN CAST(sum(saldo) AS DOUBLE) * 100.0 / CAST(sum(sum(saldo)) OVER (PARTITION BY moneda) AS DOUBLE)
       END AS participacion
FROM aged GROUP BY 1, 2
