SELECT week_start, district_id, num_cases, complete_doses, booster_doses
FROM (
    SELECT date_trunc('week', date)::DATE AS week_start, district_id,
        sum(num_cases)::BIGINT AS num_cases
    FROM build_cases
    GROUP BY ALL
)
FULL JOIN (
    SELECT date_trunc('week', vaccination_date)::DATE AS week_start, district_id,
        sum(complete_vaccination_count)::BIGINT AS complete_doses,
        sum(booster_vaccination_count)::BIGINT AS booster_doses
    FROM build_vaccinations
    GROUP BY ALL
) USING (week_start, district_id)
WHERE week_start IS NOT NULL AND district_id IS NOT NULL
