-- Row counts and control totals of the seven mart tables (DuckDB)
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
agable AS (
    SELECT * FROM c WHERE p_fecha_vencimiento IS NOT NULL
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
g AS (
    SELECT gastos.*,
           CASE WHEN regexp_full_match(trim(gastos.fecha, ws.c), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(gastos.fecha, ws.c), '%Y-%m-%d')::DATE END AS p_fecha,
           CASE WHEN regexp_full_match(trim(gastos.monto, ws.c), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(gastos.monto, ws.c) AS DECIMAL(18,2)) END AS p_monto,
           trim(gastos.expense_id, ws.c) AS s_expense_id,
           trim(gastos.proveedor, ws.c) AS s_proveedor,
           trim(gastos.concepto, ws.c) AS s_concepto,
           trim(gastos.categoria, ws.c) AS s_categoria,
           trim(gastos.moneda, ws.c) AS s_moneda,
           trim(gastos.metodo_pago, ws.c) AS s_metodo_pago
    FROM gastos, ws
),
mov AS (
    -- sales and expenses as movements; monto is the absolute amount
    SELECT p_fecha AS fecha, 'Ingreso' AS tipo, 'Ventas' AS origen, s_invoice_id AS documento,
           s_cliente AS entidad, s_categoria AS categoria, s_producto AS detalle, s_estado AS estado,
           s_moneda AS moneda, p_subtotal AS subtotal, p_impuesto AS impuesto, abs(p_monto) AS monto,
           s_metodo_pago AS metodo_pago
    FROM v
    UNION ALL
    SELECT p_fecha, 'Gasto', 'Gastos', s_expense_id, s_proveedor, s_categoria, s_concepto, 'Pagado',
           s_moneda, abs(p_monto), CAST(0 AS DECIMAL(18,2)), abs(p_monto), s_metodo_pago
    FROM g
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
cutoff AS (
    SELECT max(d) AS as_of FROM (
        SELECT fecha AS d FROM mov
        UNION ALL SELECT p_fecha FROM b
        UNION ALL SELECT p_fecha_emision FROM agable
        UNION ALL SELECT p_fecha_vencimiento FROM agable
    )
),
ent AS (
    SELECT entidad, row_number() OVER (ORDER BY entidad ASC NULLS LAST) AS entidad_id
    FROM (SELECT DISTINCT entidad FROM mov)
),
aging AS (
    SELECT a.invoice_id, a.p_fecha_emision AS fecha_emision, a.p_fecha_vencimiento AS fecha_vencimiento,
           a.cliente, a.moneda, a.p_monto_factura AS monto_factura, a.p_pagado AS pagado, a.p_saldo AS saldo,
           a.estado, k.as_of,
           CAST(datediff('day', a.p_fecha_vencimiento, k.as_of) AS INTEGER) AS dias_vencidos,
           CASE WHEN datediff('day', a.p_fecha_vencimiento, k.as_of) <= 0 THEN 'No vencido' WHEN datediff('day', a.p_fecha_vencimiento, k.as_of) <= 30 THEN '1-30' WHEN datediff('day', a.p_fecha_vencimiento, k.as_of) <= 60 THEN '31-60' WHEN datediff('day', a.p_fecha_vencimiento, k.as_of) <= 90 THEN '61-90' ELSE '90+' END AS bucket,
           e.entidad_id
    FROM agable a CROSS JOIN cutoff k
    LEFT JOIN ent e ON a.s_cliente IS NOT DISTINCT FROM e.entidad
)
SELECT 'fact_movimientos' AS tabla, count(*) AS filas, CAST(sum(monto) AS DECIMAL(38,2)) AS total FROM mov
UNION ALL
SELECT 'dim_fecha', CAST(datediff('day', min(d), max(d)) + 1 AS BIGINT), CAST(NULL AS DECIMAL(38,2))
FROM (SELECT fecha AS d FROM mov UNION ALL SELECT p_fecha FROM b)
UNION ALL SELECT 'dim_categoria', (SELECT count(*) FROM (SELECT DISTINCT tipo, categoria FROM mov)), NULL
UNION ALL SELECT 'dim_entidad', (SELECT count(*) FROM ent), NULL
UNION ALL SELECT 'banco_movimientos', count(*), CAST(sum(p_monto) AS DECIMAL(38,2)) FROM b
UNION ALL SELECT 'resumen_mensual', count(*), CAST(sum(u) AS DECIMAL(38,2)) FROM (
    SELECT strftime(fecha, '%Y-%m'), coalesce(sum(monto) FILTER (WHERE tipo = 'Ingreso'), 0)
           - coalesce(sum(monto) FILTER (WHERE tipo = 'Gasto'), 0) AS u FROM mov GROUP BY 1)
UNION ALL SELECT 'cxc_aging', count(*), CAST(sum(saldo) AS DECIMAL(38,2)) FROM aging
