-- Names seen with different padding (DuckDB)
WITH ws AS (
    -- the 29 characters that Python's str.isspace() accepts
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
        || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
)
SELECT trim(raw, (SELECT ws.c FROM ws)) AS entidad, count(DISTINCT raw) AS variantes, count(*) AS filas
FROM (SELECT cliente AS raw FROM ventas UNION ALL SELECT proveedor FROM gastos UNION ALL SELECT cliente FROM cxc)
WHERE raw IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT raw) > 1
