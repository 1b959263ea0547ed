-- The data lines of the vaccination files, split into fields, with what would fail their load.
SELECT *,
    CASE
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN list_bool_or([
            cell <> '' AND (
                NOT regexp_full_match(cell, ' *[+-]?\d+ *') OR TRY_CAST(cell AS INTEGER) IS NULL
            )
            FOR cell IN fields[4:5]
        ]) THEN 'bad_integer'
    END AS load_fault
FROM (
    SELECT *, [nullif(cell, '\N') FOR cell IN string_split(line_text, ',')] AS fields
    FROM vaccination_lines
    WHERE line_no <> 1
)
