WITH converted AS (
    SELECT row_no, district_type AS type, district_name AS name,
        TRY_CAST(district_id AS INTEGER) AS id,
        -- The federal states in the order of their codes, 01 to 16.
        CASE WHEN regexp_matches(district_id, '^\d\d') THEN [
            'Schleswig-Holstein', 'Hamburg', 'Niedersachsen', 'Bremen', 'Nordrhein-Westfalen',
            'Hessen', 'Rheinland-Pfalz', 'Baden-Württemberg', 'Bayern', 'Saarland', 'Berlin',
            'Brandenburg', 'Mecklenburg-Vorpommern', 'Sachsen', 'Sachsen-Anhalt', 'Thüringen'
        ][TRY_CAST(left(district_id, 2) AS INTEGER)] END AS state,
        TRY_CAST(area_square_km AS DOUBLE) AS area,
        [population, pop_male, pop_female, population_per_square_km] AS cells,
        [TRY_CAST(trunc(TRY_CAST(cell AS DOUBLE)) AS INTEGER) FOR cell IN cells] AS counts,
        list_bool_and([
            regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            FOR cell IN list_append(cells, area_square_km)
        ]) AS is_plain
    FROM district_sheet
    WHERE sheet_no = 2 AND row_no > 6 AND nuts3 <> '' AND regexp_full_match(district_id, ' *\d+ *')
)
SELECT id AS district_id, type, name, state, area AS area_square_km,
    counts[1] AS population, counts[4] AS population_per_square_km
FROM converted
WHERE id IS NOT NULL AND type <> '' AND name <> '' AND area IS NOT NULL
    AND is_plain AND list_count(counts) = 4 AND counts[1] > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
