-- The records of all case snapshots with their date and district.
SELECT *,
    CASE WHEN regexp_full_match(meldedatumiso, '\d{4}-\d\d-\d\d') AND meldedatumiso > '0001'
        THEN TRY_CAST(meldedatumiso AS DATE) END AS date,
    CASE WHEN regexp_full_match(idlandkreis, ' *[+-]?\d+ *')
        THEN TRY_CAST(idlandkreis AS INTEGER) END AS district_id,
    (meldedatumiso IS NULL) = (date IS NULL)
        AND (idlandkreis IS NULL) = (district_id IS NULL) AS is_good
FROM case_history
