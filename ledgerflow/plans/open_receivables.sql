-- Unpaid invoices derived from sales and payments (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
v AS (
    SELECT ventas.*,
           CASE WHEN regexp_full_match(trim(ventas.fecha, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(ventas.fecha, ws.c), '%Y-%m-%d')::DATE END AS p_fecha,
           CASE WHEN regexp_full_match(trim(ventas.monto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ventas.monto, ws.c) AS DECIMAL(18,2)) END AS p_monto,
           CASE WHEN regexp_full_match(trim(ventas.subtotal, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ventas.subtotal, ws.c) AS DECIMAL(18,2)) END AS p_subtotal,
           CASE WHEN regexp_full_match(trim(ventas.impuesto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ventas.impuesto, ws.c) AS DECIMAL(18,2)) END AS p_impuesto,
           trim(ventas.invoice_id, ws.c) AS s_invoice_id,
           trim(ventas.cliente, ws.c) AS s_cliente,
           trim(ventas.categoria, ws.c) AS s_categoria,
           trim(ventas.producto, ws.c) AS s_producto,
           trim(ventas.estado, ws.c) AS s_estado,
           trim(ventas.moneda, ws.c) AS s_moneda,
           trim(ventas.metodo_pago, ws.c) AS s_metodo_pago,
           trim(ventas.dias_credito, ws.c) AS s_dias_credito,
           trim(ventas.fecha_vencimiento, ws.c) AS s_fecha_vencimiento,
           CASE WHEN regexp_full_match(trim(ventas.fecha_vencimiento, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(ventas.fecha_vencimiento, ws.c), '%Y-%m-%d')::DATE END AS p_fecha_vencimiento
    FROM ventas, ws
),
open_recv AS (
    SELECT s.invoice_id, s.p_fecha AS fecha_emision,
           CASE WHEN s.fecha_vencimiento IS NULL OR s.s_fecha_vencimiento = ''
                THEN s.p_fecha + CAST(coalesce(CASE WHEN regexp_full_match(s.s_dias_credito, '-?[0-9]+(\.[0-9]+)?')
                                              THEN TRY_CAST(TRY_CAST(s.s_dias_credito AS DECIMAL(38,10)) AS INTEGER) END, 30) AS INTEGER)
                ELSE s.p_fecha_vencimiento END AS fecha_vencimiento,
           s.cliente, s.moneda, s.p_monto AS monto_factura,
           CAST(coalesce(p.pagado, 0) AS DECIMAL(38,2)) AS pagado,
           CAST(s.p_monto - coalesce(p.pagado, 0) AS DECIMAL(38,2)) AS saldo,
           CASE WHEN coalesce(p.pagado, 0) > 0 THEN 'Parcial' ELSE 'Pendiente' END AS estado
    FROM (SELECT DISTINCT * FROM v WHERE s_estado IS DISTINCT FROM 'Pagada') s
    LEFT JOIN (SELECT invoice_id, sum(monto) AS pagado FROM pagos WHERE invoice_id IS NOT NULL GROUP BY 1) p
           ON s.invoice_id = p.invoice_id
)
SELECT * FROM open_recv
