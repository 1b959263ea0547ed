SELECT date,
    row_number() OVER (PARTITION BY date ORDER BY incidence DESC, district_id)::INTEGER AS place,
    district_id, name, state, incidence
FROM district_incidence JOIN init_districts USING (district_id)
WHERE date IS NOT NULL AND incidence IS NOT NULL
QUALIFY place <= 10
