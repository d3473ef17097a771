-- Monthly charges of recurring contracts, 2023-01-01 to 2025-12-31 (DuckDB)
SELECT contrato_id, fecha, tipo, entidad, concepto, categoria, moneda, monto FROM (
    SELECT k.*, least(CAST(m AS DATE) + (dia_cobro - 1), last_day(CAST(m AS DATE))) AS fecha
    FROM (
        SELECT *, greatest(inicio, DATE '2023-01-01') AS lo, least(coalesce(fin, DATE '2025-12-31'), DATE '2025-12-31') AS hi
        FROM contratos
    ) k, unnest(generate_series(date_trunc('month', k.lo), date_trunc('month', k.hi), INTERVAL 1 MONTH)) AS t(m)
    WHERE k.lo <= k.hi
) WHERE fecha BETWEEN lo AND hi
