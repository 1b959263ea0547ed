SELECT date, district_id, num_cases, new_cases_last_7_days, population,
    new_cases_last_7_days / population * 100000 AS incidence
FROM build_cases LEFT JOIN init_districts USING (district_id)
