SELECT snapshot_date, idbundesland,
    coalesce(sum(anzahlfall) FILTER (neuerfall IN (0, 1)), 0)::BIGINT AS total_cases,
    coalesce(sum(anzahlfall) FILTER (neuerfall IN (1, -1)), 0)::BIGINT AS new_cases,
    coalesce(sum(anzahltodesfall) FILTER (neuertodesfall IN (0, 1)), 0)::BIGINT AS total_deaths,
    coalesce(sum(anzahltodesfall) FILTER (neuertodesfall IN (1, -1)), 0)::BIGINT AS new_deaths,
    coalesce(sum(anzahlgenesen) FILTER (neugenesen IN (0, 1)), 0)::BIGINT AS total_recovered,
    total_cases - total_deaths - total_recovered AS active_cases
FROM case_history
GROUP BY snapshot_date, idbundesland
