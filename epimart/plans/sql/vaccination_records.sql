-- Staged vaccination records with their date, their district and what becomes of them.
SELECT *,
    CASE
        WHEN landkreisid_impfort IS NULL OR landkreisid_impfort = 'u' THEN 'dropped'
        WHEN impfdatum IS NOT NULL AND vaccination_date IS NULL THEN 'bad_row'
        WHEN is_digits AND district_id IS NULL THEN 'bad_row'
        ELSE 'good'
    END AS verdict
FROM (
    SELECT *,
        regexp_full_match(landkreisid_impfort, ' *\d+ *') AS is_digits,
        CASE WHEN regexp_full_match(impfdatum, '\d{4}-\d\d-\d\d') AND impfdatum > '0001'
            THEN TRY_CAST(impfdatum AS DATE) END AS vaccination_date,
        CASE WHEN is_digits THEN TRY_CAST(landkreisid_impfort AS INTEGER) END AS district_id
    FROM staging_vaccinations
)
