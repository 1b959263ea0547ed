SELECT TRY_CAST(fields[1] AS DATE) AS vaccination_date,
    CASE WHEN regexp_full_match(fields[2], ' *\d+ *') THEN TRY_CAST(fields[2] AS INTEGER) END
        AS district_id,
    sum(doses) FILTER (kind = 1)::BIGINT AS incomplete_vaccination_count,
    sum(doses) FILTER (kind = 2)::BIGINT AS complete_vaccination_count,
    sum(doses) FILTER (kind = 3)::BIGINT AS booster_vaccination_count
FROM (
    SELECT fields, TRY_CAST(fields[4] AS INTEGER) AS kind, TRY_CAST(fields[5] AS INTEGER) AS doses
    FROM vaccination_line_fields
    ANTI JOIN vaccination_line_rejects USING (snapshot_date, file_no, line_no)
    WHERE snapshot_date = DATE '2023-03-07' AND fields[2] <> 'u'
)
GROUP BY ALL
