WITH snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM vaccination_history)
)
SELECT vaccination_date, district_id, incomplete_vaccination_count, complete_vaccination_count,
    booster_vaccination_count, min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to
FROM (
    SELECT *,
        number - row_number() OVER (
            PARTITION BY vaccination_date, district_id, incomplete_vaccination_count,
                complete_vaccination_count, booster_vaccination_count
            ORDER BY number
        ) AS run
    FROM vaccination_snapshot_facts JOIN snapshots USING (snapshot_date)
)
GROUP BY 1, 2, 3, 4, 5, run
