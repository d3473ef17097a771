-- Trailing three-month burn per currency (DuckDB)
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
ncf AS (
    SELECT strftime(p_fecha, '%Y-%m') AS anio_mes, s_moneda AS moneda,
           CAST(coalesce(sum(p_monto) FILTER (WHERE p_monto > 0), 0) AS DECIMAL(38,2)) AS entradas,
           CAST(coalesce(-sum(p_monto) FILTER (WHERE p_monto < 0), 0) AS DECIMAL(38,2)) AS salidas,
           CAST(coalesce(sum(p_monto), 0) AS DECIMAL(38,2)) AS neto
    FROM bu
    GROUP BY 1, 2
),
cash_months AS (
    SELECT s.moneda, strftime(CAST(m AS DATE), '%Y-%m') AS anio_mes
    FROM (SELECT moneda, min(strptime(anio_mes, '%Y-%m')) AS lo, max(strptime(anio_mes, '%Y-%m')) AS hi
          FROM ncf GROUP BY 1) s,
         unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS t(m)
),
burn AS (
    SELECT moneda, anio_mes, neto,
           avg(CAST(salidas AS DOUBLE)) OVER w AS burn_bruto,
           greatest(0.0, -avg(CAST(neto AS DOUBLE)) OVER w) AS burn_neto
    FROM (
        SELECT f.moneda, f.anio_mes, CAST(coalesce(x.salidas, 0) AS DECIMAL(38,2)) AS salidas,
               CAST(coalesce(x.neto, 0) AS DECIMAL(38,2)) AS neto
        FROM cash_months f LEFT JOIN ncf x ON f.moneda IS NOT DISTINCT FROM x.moneda AND f.anio_mes = x.anio_mes
    )
    WINDOW w AS (PARTITION BY moneda ORDER BY anio_mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT * FROM burn
