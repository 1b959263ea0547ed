SELECT vaccination_date, district_id, state, population,
    incomplete_vaccination_count / population * 100000 AS incomplete_per_100k,
    complete_vaccination_count / population * 100000 AS complete_per_100k,
    booster_vaccination_count / population * 100000 AS booster_per_100k
FROM build_vaccinations LEFT JOIN init_districts USING (district_id)
