-- Distinct cases and rows per database and unit label.
SELECT h.db, j.dscr AS unidad, count(DISTINCT h.causid)::BIGINT AS cases, count(*)::BIGINT AS rows
FROM hist h LEFT JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
GROUP BY h.db, j.dscr
