WITH main_labels AS (
    SELECT district_id, landkreis AS main_label
    FROM case_records
    WHERE landkreis IS NOT NULL
    GROUP BY district_id, landkreis
    QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY count(*) DESC, landkreis) = 1
)
SELECT district_id, count(*) AS n_rows, count(DISTINCT landkreis) AS n_labels, main_label,
    count(*) FILTER (landkreis <> main_label) AS other_label_rows,
    count(*) FILTER (idbundesland <> trunc(district_id / 1000)) AS wrong_state_rows
FROM case_records LEFT JOIN main_labels USING (district_id)
WHERE district_id IS NOT NULL
GROUP BY district_id, main_label
