SELECT check_name, observed, threshold::BIGINT AS threshold,
    if(check_name = 'districts_nulls', observed <= threshold, observed >= threshold) AS passed
FROM (
    SELECT 'districts_rows' AS check_name, count(*) AS observed, 401 AS threshold
    FROM init_districts
    UNION ALL SELECT 'cases_rows', count(*), 8000 FROM build_cases
    UNION ALL SELECT 'vaccinations_rows', count(*), 280000 FROM build_vaccinations
    UNION ALL SELECT 'districts_nulls', count(*) - count(district_id::BIGINT + population), 0
    FROM init_districts
)
