SELECT district_id, altersgruppe AS age_group, geschlecht AS sex,
    sum(anzahlfall)::BIGINT AS cases_estimate, sum(sum(anzahlfall)) OVER ()::BIGINT AS total_cases
FROM case_records
WHERE anzahlfall > 0
GROUP BY 1, 2, 3
QUALIFY cases_estimate >= 0.002 * total_cases
