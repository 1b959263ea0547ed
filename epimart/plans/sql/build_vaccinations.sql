SELECT vaccination_date, district_id,
    sum(anzahl) FILTER (impfschutz = 1)::BIGINT AS incomplete_vaccination_count,
    sum(anzahl) FILTER (impfschutz = 2)::BIGINT AS complete_vaccination_count,
    sum(anzahl) FILTER (impfschutz = 3)::BIGINT AS booster_vaccination_count
FROM vaccination_records
WHERE verdict = 'good'
GROUP BY ALL
