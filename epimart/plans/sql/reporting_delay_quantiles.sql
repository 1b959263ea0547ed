SELECT month, district_id, sum(anzahlfall)::BIGINT AS num_cases,
    sum(anzahlfall * delay) / sum(anzahlfall) AS mean_delay,
    min(delay) FILTER (2 * so_far >= overall)::INTEGER AS median_delay,
    min(delay) FILTER (10 * so_far >= 9 * overall)::INTEGER AS p90_delay
FROM (
    SELECT *, sum(anzahlfall) OVER (PARTITION BY month, district_id ORDER BY delay) AS so_far,
        sum(anzahlfall) OVER (PARTITION BY month, district_id) AS overall
    FROM (
        SELECT date_trunc('month', date)::DATE AS month, district_id, anzahlfall,
            date - TRY_CAST(refdatumiso AS DATE) AS delay
        FROM case_records
        WHERE isterkrankungsbeginn = 1 AND anzahlfall > 0
            AND regexp_full_match(refdatumiso, '\d{4}-\d\d-\d\d') AND refdatumiso > '0001'
    )
    WHERE delay IS NOT NULL
)
GROUP BY month, district_id
