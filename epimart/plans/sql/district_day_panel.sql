WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT date FROM build_cases UNION ALL SELECT vaccination_date FROM build_vaccinations)
)
SELECT calendar.date, d.district_id, state, population, coalesce(c.num_cases, 0) AS num_cases,
    sum(coalesce(c.num_cases, 0)) OVER (by_day ROWS 6 PRECEDING)::BIGINT AS cases_7_days,
    cases_7_days / population * 100000 AS incidence,
    sum(coalesce(complete_vaccination_count, 0)) OVER by_day::BIGINT AS complete_cumulative,
    complete_cumulative / population AS complete_ratio
FROM (SELECT *, unnest((SELECT list(date) FROM calendar)) AS day FROM init_districts) d
JOIN calendar ON calendar.date = d.day
LEFT JOIN build_cases c ON c.date = d.day AND c.district_id = d.district_id
LEFT JOIN build_vaccinations v ON v.vaccination_date = d.day AND v.district_id = d.district_id
WINDOW by_day AS (PARTITION BY d.district_id ORDER BY d.day)
