SELECT now.date, lag_days, count(*) AS n_districts,
    CASE WHEN count(DISTINCT now.complete_ratio) > 1 AND count(DISTINCT later.incidence) > 1
        THEN corr(now.complete_ratio, later.incidence) END AS correlation
FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS lag_days FROM district_day_panel) now
JOIN district_day_panel later
    ON later.district_id = now.district_id AND later.date = now.date + lag_days
GROUP BY now.date, lag_days
