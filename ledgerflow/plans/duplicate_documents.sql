-- Ids that occur in more than one row (DuckDB)
SELECT 'Ventas' AS origen, invoice_id AS documento, sum(n) AS filas, count(*) AS distintas
FROM (SELECT ventas.*, count(*) AS n FROM ventas GROUP BY ALL) GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'Gastos', expense_id, sum(n), count(*)
FROM (SELECT gastos.*, count(*) AS n FROM gastos GROUP BY ALL) GROUP BY 2 HAVING sum(n) > 1
