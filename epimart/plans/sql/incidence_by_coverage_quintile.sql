SELECT date, quintile, count(*) AS n_districts, sum(population)::BIGINT AS population,
    sum(complete_cumulative) / sum(population) AS complete_ratio,
    sum(cases_7_days) / sum(population) * 100000 AS incidence
FROM (
    SELECT *,
        (
            5 * (row_number() OVER (same_day ORDER BY complete_ratio, district_id) - 1)
            // count(*) OVER same_day + 1
        )::INTEGER AS quintile
    FROM district_day_panel
    WHERE date IN (SELECT date FROM district_day_panel WHERE complete_cumulative > 0)
    WINDOW same_day AS (PARTITION BY date)
)
GROUP BY date, quintile
