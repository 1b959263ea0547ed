SELECT date, district_id, new_cases_last_7_days,
    sum(num_cases) OVER last_week::BIGINT AS cases_7_days,
    count(*) OVER last_week::INTEGER AS days_reported,
    cases_7_days / population * 100000 AS incidence
FROM build_cases LEFT JOIN init_districts USING (district_id)
WHERE date IS NOT NULL
WINDOW last_week AS (PARTITION BY district_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
