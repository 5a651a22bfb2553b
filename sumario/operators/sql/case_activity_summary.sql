-- Per case: distinct entries, first and last valid day, distinct unit labels.
SELECT h.db, h.causid, count(DISTINCT h.histid)::BIGINT AS entries,
       min({{date:h.febo}}) AS first_day, max({{date:h.febo}}) AS last_day,
       count(DISTINCT j.dscr)::BIGINT AS units
FROM hist h LEFT JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
GROUP BY h.db, h.causid
