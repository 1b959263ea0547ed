-- The records of all vaccination snapshots that name a site, with their date and district.
SELECT *,
    regexp_full_match(landkreisid_impfort, ' *\d+ *') AS is_digits,
    CASE WHEN regexp_full_match(impfdatum, '\d{4}-\d\d-\d\d') AND impfdatum > '0001'
        THEN TRY_CAST(impfdatum AS DATE) END AS vaccination_date,
    CASE WHEN is_digits THEN TRY_CAST(landkreisid_impfort AS INTEGER) END AS district_id,
    (impfdatum IS NULL) = (vaccination_date IS NULL)
        AND is_digits = (district_id IS NOT NULL) AS is_good
FROM vaccination_history
WHERE landkreisid_impfort <> 'u'
