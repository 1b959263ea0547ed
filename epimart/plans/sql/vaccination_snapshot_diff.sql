WITH pairs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot
    FROM (SELECT DISTINCT snapshot_date FROM vaccination_history)
    QUALIFY previous_snapshot IS NOT NULL
), doses AS (
    SELECT snapshot_date AS known_on, vaccination_date, district_id, impfschutz AS dose_kind,
        sum(anzahl)::BIGINT AS n
    FROM vaccination_history_records
    WHERE is_good
    GROUP BY ALL
), newer AS (
    SELECT * FROM pairs JOIN doses ON known_on = snapshot_date
), older AS (
    SELECT * FROM pairs JOIN doses ON known_on = previous_snapshot
)
SELECT coalesce(n.snapshot_date, o.snapshot_date) AS snapshot_date,
    coalesce(n.previous_snapshot, o.previous_snapshot) AS previous_snapshot,
    coalesce(n.vaccination_date, o.vaccination_date) AS vaccination_date,
    coalesce(n.district_id, o.district_id) AS district_id,
    coalesce(n.dose_kind, o.dose_kind) AS dose_kind,
    CASE
        WHEN o.snapshot_date IS NULL THEN 'added'
        WHEN n.snapshot_date IS NULL THEN 'removed'
        WHEN n.n IS DISTINCT FROM o.n THEN 'changed'
    END AS change,
    o.n AS old_doses, n.n AS new_doses, coalesce(n.n, 0) - coalesce(o.n, 0) AS delta
FROM newer n
FULL JOIN older o ON n.snapshot_date = o.snapshot_date
    AND n.vaccination_date IS NOT DISTINCT FROM o.vaccination_date
    AND n.district_id IS NOT DISTINCT FROM o.district_id
    AND n.dose_kind IS NOT DISTINCT FROM o.dose_kind
WHERE change IS NOT NULL
