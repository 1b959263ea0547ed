SELECT (date + days_later::INTEGER) AS date, district_id,
    coalesce(sum(num_cases), 0)::BIGINT AS cases_7_days, population,
    cases_7_days / population * 100000 AS incidence
FROM (SELECT *, unnest(range(7)) AS days_later FROM build_cases WHERE date IS NOT NULL)
JOIN init_districts USING (district_id)
GROUP BY 1, 2, population
HAVING cases_7_days * 1000 >= population
