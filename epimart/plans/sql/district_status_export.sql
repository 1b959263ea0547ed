SELECT district_id, date AS as_of, name, days.state, incidence, previous_incidence, total_cases,
    complete_ratio,
    rank() OVER (PARTITION BY days.state ORDER BY incidence DESC)::INTEGER AS state_rank
FROM (
    SELECT *, lag(incidence, 7) OVER (PARTITION BY district_id ORDER BY date) AS previous_incidence,
        sum(num_cases) OVER (PARTITION BY district_id)::BIGINT AS total_cases
    FROM district_day_panel
    QUALIFY date = max(date) OVER ()
) days
JOIN init_districts USING (district_id)
