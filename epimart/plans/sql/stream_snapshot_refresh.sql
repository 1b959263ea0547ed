SELECT * EXCLUDE (snapshot_date), snapshot_date
FROM vaccination_snapshot_facts
WHERE snapshot_date = (SELECT max(snapshot_date) FROM vaccination_history)
