WITH written AS (
    SELECT * FROM case_snapshot_facts
    EXCEPT
    SELECT p.snapshot_date, f.* EXCLUDE (snapshot_date)
    FROM case_snapshot_pairs p JOIN case_snapshot_facts f ON f.snapshot_date = p.previous_snapshot
)
SELECT f.date, f.district_id, f.num_cases, f.new_cases_last_7_days,
    max(w.snapshot_date) AS last_changed
FROM case_snapshot_facts f
JOIN written w
    ON w.date IS NOT DISTINCT FROM f.date AND w.district_id IS NOT DISTINCT FROM f.district_id
WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM case_history)
GROUP BY ALL
