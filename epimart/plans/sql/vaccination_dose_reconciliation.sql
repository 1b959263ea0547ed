SELECT date_trunc('month', vaccination_date)::DATE AS month,
    CASE
        WHEN verdict <> 'good' THEN verdict
        WHEN impfschutz IS NULL OR impfschutz NOT IN (1, 2, 3) THEN 'other_kind'
        WHEN district_id IS NULL THEN 'null_district'
        WHEN population IS NULL THEN 'unlisted_district'
        ELSE 'counted'
    END AS fate,
    count(*) AS n_rows, coalesce(sum(anzahl), 0)::BIGINT AS num_doses
FROM vaccination_records LEFT JOIN init_districts USING (district_id)
GROUP BY ALL
