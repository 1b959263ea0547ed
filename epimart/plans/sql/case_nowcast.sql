WITH totals AS (
    SELECT snapshot_date, date, coalesce(sum(num_cases), 0) AS cases
    FROM case_snapshot_facts
    GROUP BY ALL
), growth AS (
    SELECT today.snapshot_date - today.date AS age,
        median(coalesce(tomorrow.cases, 0) / today.cases) AS step
    FROM totals today
    LEFT JOIN totals tomorrow
        ON tomorrow.snapshot_date = today.snapshot_date + 1 AND tomorrow.date = today.date
    WHERE today.cases > 0 AND today.snapshot_date + 1 IN (SELECT snapshot_date FROM case_history)
    GROUP BY ALL
)
SELECT *, reported_cases * factor AS nowcast_cases
FROM (
    SELECT date, district_id, coalesce(num_cases, 0) AS reported_cases,
        (SELECT coalesce(product(step), 1) FROM growth WHERE age BETWEEN snapshot_date - date AND 7)
            AS factor
    FROM case_snapshot_facts
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_history)
        AND snapshot_date - date BETWEEN 1 AND 7 AND district_id IS NOT NULL
)
