SELECT i.district_id, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
    CASE WHEN count(DISTINCT incidence) > 1 AND count(DISTINCT complete_vaccination_ratio) > 1
        THEN corr(incidence, complete_vaccination_ratio) END AS correlation
FROM district_incidence i
JOIN district_vaccination_ratio r ON r.vaccination_date = i.date AND r.district_id = i.district_id
WHERE incidence IS NOT NULL AND complete_vaccination_ratio IS NOT NULL
GROUP BY i.district_id
