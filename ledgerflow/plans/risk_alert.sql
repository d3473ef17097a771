-- Risk label per currency (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
b AS (
    SELECT banco.*,
           CASE WHEN regexp_full_match(trim(banco.fecha, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(banco.fecha, ws.c), '%Y-%m-%d')::DATE END AS p_fecha,
           CASE WHEN regexp_full_match(trim(banco.monto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(banco.monto, ws.c) AS DECIMAL(18,2)) END AS p_monto,
           trim(banco.descripcion, ws.c) AS s_descripcion,
           trim(banco.tipo, ws.c) AS s_tipo,
           trim(banco.moneda, ws.c) AS s_moneda
    FROM banco, ws
),
bu AS (
    -- one bank movement per move_id: the earliest delivery
    SELECT * EXCLUDE (rn) FROM (
        SELECT b.*, row_number() OVER (PARTITION BY move_id ORDER BY recibido) AS rn FROM b
    ) WHERE rn = 1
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
),
risk AS (
    SELECT moneda, liquidez, morosidad, concentracion, liquidez * 0.4 + morosidad * 0.4 + concentracion * 0.2 AS score
    FROM (
        SELECT u.moneda,
               CASE WHEN coalesce(f.inflow, 0) > 0 THEN least(greatest(CAST(f.outflow AS DOUBLE) * 100.0 / CAST(f.inflow AS DOUBLE), 0.0), 100.0)
                    WHEN coalesce(f.outflow, 0) > 0 THEN 100.0 ELSE 0.0 END AS liquidez,
               coalesce(least(greatest(o.pct, 0.0), 100.0), 0.0) AS morosidad,
               coalesce(least(greatest(t.pct, 0.0), 100.0), 0.0) AS concentracion
        FROM (SELECT s_moneda AS moneda FROM bu UNION SELECT moneda FROM aged) u
        LEFT JOIN (SELECT s_moneda AS moneda, coalesce(-sum(p_monto) FILTER (WHERE p_monto < 0), 0) AS outflow,
                          coalesce(sum(p_monto) FILTER (WHERE p_monto > 0), 0) AS inflow FROM bu GROUP BY 1) f
               ON u.moneda IS NOT DISTINCT FROM f.moneda
        LEFT JOIN (SELECT moneda, CASE WHEN sum(saldo) <> 0 THEN CAST(coalesce(sum(saldo) FILTER (WHERE dias_vencidos > 0), 0) AS DOUBLE) * 100.0 / CAST(sum(saldo) AS DOUBLE) END AS pct
                   FROM aged GROUP BY 1) o ON u.moneda IS NOT DISTINCT FROM o.moneda
        LEFT JOIN (SELECT tt.moneda, CASE WHEN tt.total <> 0 THEN CAST(coalesce(kk.top3, 0) AS DOUBLE) * 100.0 / CAST(tt.total AS DOUBLE) END AS pct
                   FROM (SELECT moneda, sum(saldo) AS total FROM aged GROUP BY 1) tt
                   LEFT JOIN (SELECT moneda, sum(s) AS top3 FROM (
                                SELECT moneda, cliente, sum(saldo) AS s,
                                       row_number() OVER (PARTITION BY moneda ORDER BY sum(saldo) DESC, cliente ASC NULLS LAST) AS r
                                FROM aged GROUP BY 1, 2) WHERE r <= 3 GROUP BY 1) kk
                          ON tt.moneda IS NOT DISTINCT FROM kk.moneda) t ON u.moneda IS NOT DISTINCT FROM t.moneda
    )
)
SELECT moneda, score, CASE WHEN score < 40 THEN 'Bajo riesgo' WHEN score < 70 THEN 'Riesgo moderado'
                           ELSE 'Riesgo crítico' END AS alerta
FROM risk
