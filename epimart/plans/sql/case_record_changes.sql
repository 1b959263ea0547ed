SELECT p.snapshot_date, idlandkreis, meldedatumiso, refdatumiso, altersgruppe, geschlecht,
    anzahlfall, anzahltodesfall,
    count(*) FILTER (h.snapshot_date = p.previous_snapshot) AS old_rows,
    count(*) FILTER (h.snapshot_date = p.snapshot_date) AS new_rows
FROM case_snapshot_pairs p
JOIN case_history h ON h.snapshot_date BETWEEN p.previous_snapshot AND p.snapshot_date
GROUP BY ALL
HAVING old_rows <> new_rows
