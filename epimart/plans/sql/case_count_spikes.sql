SELECT date, district_id, num_cases, median(num_cases) OVER earlier AS baseline
FROM build_cases
WHERE date IS NOT NULL AND district_id IS NOT NULL AND num_cases IS NOT NULL
WINDOW earlier AS (PARTITION BY district_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 14 AND num_cases > 5 * greatest(baseline, 1)
