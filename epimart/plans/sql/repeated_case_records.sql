SELECT objectid, meldedatumiso, idlandkreis, n_copies, anzahlfall * (n_copies - 1) AS surplus_cases
FROM (SELECT *, count(*) AS n_copies FROM staging_cases GROUP BY ALL)
WHERE n_copies > 1
