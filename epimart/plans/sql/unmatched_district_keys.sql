SELECT district_id,
    EXISTS (SELECT 1 FROM init_districts d WHERE d.district_id = ids.district_id) AS in_districts,
    (SELECT count(*) FROM build_cases c WHERE c.district_id IS NOT DISTINCT FROM ids.district_id)
        AS case_rows,
    (
        SELECT count(*) FROM build_vaccinations v
        WHERE v.district_id IS NOT DISTINCT FROM ids.district_id
    ) AS vaccination_rows,
    (
        SELECT coalesce(sum(num_cases), 0)::BIGINT FROM build_cases c
        WHERE c.district_id IS NOT DISTINCT FROM ids.district_id
    ) AS num_cases,
    (
        SELECT coalesce(sum(anzahl), 0)::BIGINT FROM vaccination_records v
        WHERE v.district_id IS NOT DISTINCT FROM ids.district_id
            AND verdict = 'good' AND impfschutz IN (1, 2, 3)
    ) AS num_doses
FROM (
    SELECT district_id FROM (
        SELECT district_id FROM init_districts
        UNION ALL SELECT DISTINCT district_id FROM build_cases
        UNION ALL SELECT DISTINCT district_id FROM build_vaccinations
    )
    GROUP BY district_id
    HAVING count(*) < 3
) ids
