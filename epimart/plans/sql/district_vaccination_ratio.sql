SELECT build_vaccinations.*, population,
    sum(complete_vaccination_count) OVER to_date::BIGINT AS complete_vaccination_cumulative,
    complete_vaccination_cumulative / population AS complete_vaccination_ratio
FROM build_vaccinations LEFT JOIN init_districts USING (district_id)
WINDOW to_date AS (PARTITION BY district_id ORDER BY vaccination_date NULLS LAST)
