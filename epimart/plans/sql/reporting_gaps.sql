SELECT table_name, district_id, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY table_name, district_id ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INTEGER AS n_days
FROM (
    SELECT 'cases' AS table_name, district_id, date FROM build_cases
    UNION ALL SELECT 'vaccinations', district_id, vaccination_date FROM build_vaccinations
)
WHERE date IS NOT NULL AND district_id IS NOT NULL
QUALIFY n_days > 0
