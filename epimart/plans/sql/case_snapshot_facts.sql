-- The cases fact of every snapshot.
SELECT snapshot_date, date, district_id,
    sum(anzahlfall)::BIGINT AS num_cases,
    sum(sum(anzahlfall)) OVER (
        PARTITION BY snapshot_date, district_id ORDER BY date NULLS LAST ROWS 6 PRECEDING
    )::BIGINT AS new_cases_last_7_days
FROM case_history_records
WHERE is_good
GROUP BY snapshot_date, date, district_id
