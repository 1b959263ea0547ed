WITH shares (altersgruppe, band, share) AS (
    VALUES ('A00-A04', '00-04', 1.00), ('A05-A14', '05-11', 0.70), ('A05-A14', '12-17', 0.30),
        ('A15-A34', '12-17', 0.15), ('A15-A34', '18-59', 0.85), ('A35-A59', '18-59', 1.00),
        ('A60-A79', '60+', 1.00), ('A80+', '60+', 1.00)
)
SELECT date_trunc('week', date)::DATE AS week_start, district_id, age_band,
    coalesce(sum(cases), 0)::DECIMAL(20, 2) AS num_cases,
    coalesce(sum(doses), 0)::BIGINT AS complete_doses
FROM (
    SELECT date, district_id, coalesce(band, 'unknown') AS age_band,
        anzahlfall * coalesce(share, 1.00) AS cases, NULL AS doses
    FROM case_records LEFT JOIN shares USING (altersgruppe)
    UNION ALL
    SELECT vaccination_date, district_id,
        if(altergruppe IN (SELECT band FROM shares), altergruppe, 'unknown'),
        NULL, if(impfschutz = 2, anzahl, NULL)
    FROM vaccination_records
    WHERE verdict = 'good'
)
WHERE date IS NOT NULL AND district_id IS NOT NULL
GROUP BY ALL
