SELECT date, level, if(level = 'state', state, NULL) AS state,
    sum(population)::BIGINT AS population, sum(num_cases)::BIGINT AS num_cases,
    sum(cases_7_days)::BIGINT AS cases_7_days,
    sum(cases_7_days) / sum(population) * 100000 AS incidence,
    sum(complete_cumulative)::BIGINT AS complete_cumulative,
    sum(complete_cumulative) / sum(population) AS complete_ratio
FROM (SELECT *, unnest(['state', 'country']) AS level FROM district_day_panel)
GROUP BY 1, 2, 3
