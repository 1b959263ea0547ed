SELECT grouping(report_year, state, age_group, sex)::INTEGER AS rolled_up,
    report_year, state, age_group, sex,
    coalesce(sum(anzahlfall), 0)::BIGINT AS num_cases,
    coalesce(sum(anzahltodesfall), 0)::BIGINT AS num_deaths,
    coalesce(sum(anzahlgenesen), 0)::BIGINT AS num_recovered,
    CASE WHEN num_cases > 0 THEN num_deaths / num_cases END AS fatality_ratio
FROM (
    SELECT *, year(date)::INTEGER AS report_year, altersgruppe AS age_group, geschlecht AS sex
    FROM case_records LEFT JOIN init_districts USING (district_id)
)
GROUP BY CUBE (report_year, state, age_group, sex)
HAVING count(*) > 0
