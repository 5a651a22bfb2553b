-- Typed history: one row per entry, labels attached, valid dates as dates.
WITH h AS (SELECT DISTINCT db, histid, causid, juzgid, tiesid, estaid, febo, fepf, fefi, obse FROM hist)
SELECT h.db, h.histid, h.causid, j.dscr AS unidad, t.dscr AS tipo, e.dscr AS estado,
       {{date:h.febo}} AS febo_date, {{date:h.fepf}} AS fepf_date, {{date:h.fefi}} AS fefi_date,
       h.obse
FROM h
LEFT JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
LEFT JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
LEFT JOIN esta e ON e.db = h.db AND e.estaid = h.estaid
