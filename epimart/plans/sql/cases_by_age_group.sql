SELECT *,
    CASE WHEN date IS NOT NULL THEN sum(num_cases) OVER (
        PARTITION BY district_id, age_group ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING
    )::BIGINT END AS cases_7_days
FROM (
    SELECT date, district_id, altersgruppe AS age_group, sum(anzahlfall)::BIGINT AS num_cases,
        sum(anzahltodesfall)::BIGINT AS num_deaths
    FROM case_records
    GROUP BY ALL
)
