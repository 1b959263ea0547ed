WITH running AS (
    SELECT district_id, vaccination_date, dose,
        sum(doses) OVER (PARTITION BY district_id, dose ORDER BY vaccination_date)::BIGINT AS so_far
    FROM (
        SELECT district_id, vaccination_date, unnest(['complete', 'booster']) AS dose,
            unnest([complete_vaccination_count, booster_vaccination_count]) AS doses
        FROM build_vaccinations
    )
    WHERE vaccination_date IS NOT NULL AND doses IS NOT NULL
), targets AS (
    SELECT *, unnest([25, 50, 60, 70, 80]) AS target_percent
    FROM (SELECT *, unnest(['complete', 'booster']) AS dose FROM init_districts)
)
SELECT t.district_id, t.dose, target_percent, min(vaccination_date) AS reached_on,
    arg_min(so_far, vaccination_date) AS cumulative_doses
FROM targets t
LEFT JOIN running r ON r.district_id = t.district_id AND r.dose = t.dose
    AND so_far * 100 >= target_percent::BIGINT * population
GROUP BY ALL
