WITH newer AS (
    SELECT * FROM case_snapshot_pairs JOIN case_snapshot_facts USING (snapshot_date)
), older AS (
    SELECT p.*, date, district_id, num_cases
    FROM case_snapshot_pairs p JOIN case_snapshot_facts f ON f.snapshot_date = p.previous_snapshot
)
SELECT coalesce(n.snapshot_date, o.snapshot_date) AS snapshot_date,
    coalesce(n.previous_snapshot, o.previous_snapshot) AS previous_snapshot,
    coalesce(n.date, o.date) AS date, coalesce(n.district_id, o.district_id) AS district_id,
    CASE
        WHEN o.snapshot_date IS NULL THEN 'added'
        WHEN n.snapshot_date IS NULL THEN 'removed'
        WHEN n.num_cases IS DISTINCT FROM o.num_cases THEN 'changed'
    END AS change,
    o.num_cases AS old_cases, n.num_cases AS new_cases,
    coalesce(n.num_cases, 0) - coalesce(o.num_cases, 0) AS delta
FROM newer n
FULL JOIN older o ON n.snapshot_date = o.snapshot_date AND n.date IS NOT DISTINCT FROM o.date
    AND n.district_id IS NOT DISTINCT FROM o.district_id
WHERE change IS NOT NULL
