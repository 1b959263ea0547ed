SELECT district_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_days,
    sum(num_cases)::BIGINT AS num_cases, first(date ORDER BY incidence DESC, date) AS peak_date,
    max(incidence) AS peak_incidence, max(date) = max(last_day) AS ongoing
FROM (
    SELECT *, cases_7_days * 1000 >= population AS is_high, max(date) OVER () AS last_day,
        count(*) FILTER (cases_7_days * 1000 < population)
            OVER (PARTITION BY district_id ORDER BY date) AS low_days_so_far
    FROM district_day_panel
)
WHERE is_high
GROUP BY district_id, low_days_so_far
