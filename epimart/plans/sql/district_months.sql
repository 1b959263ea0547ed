-- The daily panel by calendar month.
SELECT date_trunc('month', date)::DATE AS month, district_id, sum(num_cases)::BIGINT AS num_cases,
    arg_min(complete_ratio, date) AS opening_ratio,
    arg_max(complete_cumulative, date) AS closing_doses
FROM district_day_panel
GROUP BY ALL
