-- History rows per unit and type label in each real database.
SELECT h.db AS base, j.dscr, t.dscr AS dscr_2, count(*) AS total
FROM hist h
LEFT JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
LEFT JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
WHERE h.db IN (SELECT db FROM db_catalog WHERE NOT is_template)
GROUP BY ALL
