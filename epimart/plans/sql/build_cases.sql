SELECT date, district_id,
    sum(anzahlfall)::BIGINT AS num_cases,
    sum(sum(anzahlfall)) OVER recent::BIGINT AS new_cases_last_7_days
FROM case_records
GROUP BY date, district_id
WINDOW recent AS (PARTITION BY district_id ORDER BY date NULLS LAST ROWS 6 PRECEDING)
