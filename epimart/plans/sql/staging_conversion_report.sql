WITH cells AS (
    SELECT column_name, cell FROM staging_cases UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (meldedatumiso, refdatumiso, datenstandiso, idlandkreis)
    )
    UNION ALL
    SELECT column_name, cell FROM staging_vaccinations UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (impfdatum, landkreisid_impfort)
    )
)
SELECT column_name,
    CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN column_name = 'landkreisid_impfort' AND cell = 'u' THEN 'unknown'
        WHEN column_name = 'landkreisid_impfort' AND NOT regexp_full_match(cell, ' *\d+ *')
            THEN 'to_null'
        WHEN column_name LIKE '%landkreis%' THEN if(
            regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS INTEGER) IS NOT NULL,
            'ok', 'error'
        )
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell > '0001'
            AND TRY_CAST(cell AS DATE) IS NOT NULL THEN 'ok'
        ELSE 'error'
    END AS outcome,
    count(*) AS n_rows, count(DISTINCT cell) AS n_values, min(cell) AS example
FROM cells
GROUP BY ALL
