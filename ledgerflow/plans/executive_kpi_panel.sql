-- Monthly dashboard panel per currency (DuckDB)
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
sumc AS (
    SELECT strftime(fecha, '%Y-%m') AS anio_mes, moneda,
           CAST(coalesce(sum(monto) FILTER (WHERE tipo = 'Gasto'), 0) AS DECIMAL(38,2)) AS Gasto,
           CAST(coalesce(sum(monto) FILTER (WHERE tipo = 'Ingreso'), 0) AS DECIMAL(38,2)) AS Ingreso
    FROM mov
    GROUP BY 1, 2
),
full_months AS (
    SELECT s.moneda, strftime(CAST(m AS DATE), '%Y-%m') AS anio_mes
    FROM (SELECT moneda, min(strptime(anio_mes, '%Y-%m')) AS lo, max(strptime(anio_mes, '%Y-%m')) AS hi
          FROM sumc GROUP BY 1) s,
         unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS t(m)
),
filled AS (
    SELECT f.moneda, f.anio_mes,
           CAST(coalesce(x.Ingreso, 0) AS DECIMAL(38,2)) AS ingreso, CAST(coalesce(x.Gasto, 0) AS DECIMAL(38,2)) AS gasto,
           CAST(coalesce(x.Ingreso - x.Gasto, 0) AS DECIMAL(38,2)) AS utilidad
    FROM full_months f LEFT JOIN sumc x ON f.moneda IS NOT DISTINCT FROM x.moneda AND f.anio_mes = x.anio_mes
),
mom AS (
    SELECT *,
           CASE WHEN lag(ingreso) OVER w <> 0 THEN (CAST(ingreso AS DOUBLE) / CAST(lag(ingreso) OVER w AS DOUBLE) - 1) * 100 END AS var_ingreso,
           CASE WHEN lag(gasto) OVER w <> 0 THEN (CAST(gasto AS DOUBLE) / CAST(lag(gasto) OVER w AS DOUBLE) - 1) * 100 END AS var_gasto,
           CASE WHEN lag(utilidad) OVER w <> 0 THEN (CAST(utilidad AS DOUBLE) / CAST(lag(utilidad) OVER w AS DOUBLE) - 1) * 100 END AS var_utilidad
    FROM filled
    WINDOW w AS (PARTITION BY moneda ORDER BY anio_mes)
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
ncf AS (
    SELECT strftime(p_fecha, '%Y-%m') AS anio_mes, s_moneda AS moneda,
           CAST(coalesce(sum(p_monto) FILTER (WHERE p_monto > 0), 0) AS DECIMAL(38,2)) AS entradas,
           CAST(coalesce(-sum(p_monto) FILTER (WHERE p_monto < 0), 0) AS DECIMAL(38,2)) AS salidas,
           CAST(coalesce(sum(p_monto), 0) AS DECIMAL(38,2)) AS neto
    FROM bu
    GROUP BY 1, 2
)
SELECT s.anio_mes, s.moneda, s.Ingreso AS ingreso, s.Gasto AS gasto, CAST(s.Ingreso - s.Gasto AS DECIMAL(38,2)) AS utilidad,
       CASE WHEN s.Ingreso <> 0 THEN CAST(s.Ingreso - s.Gasto AS DOUBLE) / CAST(s.Ingreso AS DOUBLE) END AS margen_neto,
       m.var_ingreso, k.neto AS flujo_neto
FROM sumc s
LEFT JOIN mom m ON s.moneda IS NOT DISTINCT FROM m.moneda AND s.anio_mes IS NOT DISTINCT FROM m.anio_mes
LEFT JOIN ncf k ON s.anio_mes IS NOT DISTINCT FROM k.anio_mes AND s.moneda IS NOT DISTINCT FROM k.moneda
