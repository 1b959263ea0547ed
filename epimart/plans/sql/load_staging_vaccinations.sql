SELECT fields[1] AS impfdatum, fields[2] AS landkreisid_impfort, fields[3] AS altergruppe,
    TRY_CAST(fields[4] AS INTEGER) AS impfschutz, TRY_CAST(fields[5] AS INTEGER) AS anzahl
FROM vaccination_line_fields
WHERE snapshot_date = DATE '2023-03-07' AND load_fault IS NULL
