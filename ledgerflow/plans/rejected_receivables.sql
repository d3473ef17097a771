-- Receivables with a missing or invalid due date (DuckDB)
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
)
SELECT invoice_id, fecha_emision, fecha_vencimiento, cliente, moneda, monto_factura, pagado, saldo, estado,
       dias_vencidos,
       CASE WHEN fecha_vencimiento IS NULL THEN 'nula'
            WHEN trim(fecha_vencimiento, (SELECT ws.c FROM ws)) = '' THEN 'vacia'
            ELSE 'invalida' END AS motivo
FROM c WHERE p_fecha_vencimiento IS NULL
