-- Every case snapshot but the first, with the one before it.
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot
FROM (SELECT DISTINCT snapshot_date FROM case_history)
QUALIFY previous_snapshot IS NOT NULL
