WITH declared AS (
    SELECT 'staging_cases' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE staging_cases)
    UNION ALL
    SELECT 'staging_vaccinations', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE staging_vaccinations)
), cells AS (
    SELECT 'staging_cases' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_cases)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_vaccinations', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_vaccinations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows, n_rows - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS n_empty,
    CASE WHEN is_text THEN max(strlen(cell))::INTEGER END AS max_bytes,
    CASE WHEN is_text THEN count(*) FILTER (strlen(cell) > 256) END AS n_too_long
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
