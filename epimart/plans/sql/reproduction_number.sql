SELECT today.date, today.level, today.state, today.cases_7_days,
    earlier.cases_7_days AS earlier_cases_7_days,
    CASE WHEN today.cases_7_days > 0 AND earlier.cases_7_days > 0
        THEN today.cases_7_days / earlier.cases_7_days END AS r,
    CASE WHEN r IS NOT NULL
        THEN r / exp(1.96 * sqrt(1 / today.cases_7_days + 1 / earlier.cases_7_days)) END AS r_low,
    CASE WHEN r IS NOT NULL
        THEN r * exp(1.96 * sqrt(1 / today.cases_7_days + 1 / earlier.cases_7_days)) END AS r_high
FROM state_daily_rollup today
JOIN state_daily_rollup earlier ON earlier.date = today.date - 4 AND earlier.level = today.level
    AND earlier.state IS NOT DISTINCT FROM today.state
WHERE earlier.date >= (SELECT min(date) + 6 FROM state_daily_rollup)
