SELECT d.snapshot_date, d.district_id,
    coalesce(sum(num_cases) FILTER (f.snapshot_date = d.snapshot_date), 0)::BIGINT AS first_cases,
    coalesce(sum(num_cases) FILTER (f.snapshot_date = newest), 0)::BIGINT AS revised_cases,
    first_cases / population * 100000 AS first_incidence,
    revised_cases / population * 100000 AS revised_incidence,
    CASE WHEN revised_cases > 0 THEN first_cases / revised_cases END AS completeness
FROM (
    SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM case_history)) AS snapshot_date,
        (SELECT max(snapshot_date) FROM case_history) AS newest
    FROM init_districts
) d
LEFT JOIN case_snapshot_facts f
    ON f.district_id = d.district_id AND f.date BETWEEN d.snapshot_date - 7 AND d.snapshot_date - 1
GROUP BY d.snapshot_date, d.district_id, population
