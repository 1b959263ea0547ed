WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, district_id,
        coalesce(sum(num_cases), 0)::BIGINT AS num_cases
    FROM build_cases
    WHERE date IS NOT NULL AND district_id IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.num_cases, 0) AS previous_cases,
    CASE WHEN previous_cases > 0 THEN this.num_cases / previous_cases END AS growth_factor,
    CASE WHEN growth_factor > 1 THEN 7 / log2(growth_factor) END AS doubling_days
FROM weeks this
LEFT JOIN weeks earlier
    ON earlier.district_id = this.district_id AND earlier.week_start = this.week_start - 7
