WITH RECURSIVE sizes AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number,
        (SELECT count(*) FROM case_snapshot_facts f WHERE f.snapshot_date = s.snapshot_date)
            AS case_rows,
        (SELECT count(*) FROM vaccination_snapshot_facts f WHERE f.snapshot_date = s.snapshot_date)
            AS vaccination_rows,
        snapshot_date IN (
            SELECT snapshot_date FROM case_history_records WHERE NOT is_good
            UNION SELECT snapshot_date FROM vaccination_history_records WHERE NOT is_good
        ) AS is_spoiled
    FROM (
        SELECT snapshot_date FROM case_history UNION SELECT snapshot_date FROM vaccination_history
    ) s
), decisions (number, accepted, served_snapshot, served_cases, served_vaccinations) AS (
    SELECT 0::BIGINT, false, NULL::DATE, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT s.number,
        NOT is_spoiled AND least(case_rows, vaccination_rows) > 0
            AND case_rows >= 0.95 * served_cases
            AND vaccination_rows >= 0.95 * served_vaccinations AS passes,
        if(passes, snapshot_date, served_snapshot),
        if(passes, case_rows, served_cases),
        if(passes, vaccination_rows, served_vaccinations)
    FROM decisions d JOIN sizes s ON s.number = d.number + 1
)
SELECT snapshot_date, case_rows, vaccination_rows, accepted, served_snapshot
FROM sizes JOIN decisions USING (number)
