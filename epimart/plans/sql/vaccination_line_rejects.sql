SELECT snapshot_date, file_no, line_no,
    CASE
        WHEN load_fault IS NOT NULL THEN load_fault
        WHEN fields[2] IS NULL OR fields[2] = 'u' THEN NULL
        WHEN fields[1] IS NOT NULL AND NOT (
            regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
            AND fields[1] > '0001' AND TRY_CAST(fields[1] AS DATE) IS NOT NULL
        ) THEN 'bad_date'
        WHEN regexp_full_match(fields[2], ' *\d+ *') AND TRY_CAST(fields[2] AS INTEGER) IS NULL
            THEN 'bad_district'
    END AS reason,
    line_text
FROM vaccination_line_fields
WHERE reason IS NOT NULL
