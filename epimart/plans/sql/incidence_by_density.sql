SELECT month, type,
    CASE
        WHEN population_per_square_km < 150 THEN 'low'
        WHEN population_per_square_km < 1000 THEN 'medium'
        ELSE 'high'
    END AS density_class,
    count(*) AS n_districts, sum(population)::BIGINT AS population,
    sum(area_square_km) AS area_square_km, sum(num_cases)::BIGINT AS num_cases,
    sum(num_cases) / sum(population) * 100000 AS cases_per_100k,
    sum(closing_doses) / sum(population) AS complete_ratio
FROM district_months JOIN init_districts USING (district_id)
GROUP BY 1, 2, 3
