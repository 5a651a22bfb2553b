-- Lookup labels grouped by normal form.
WITH l AS (SELECT 'juzg' AS lookup, db, dscr FROM juzg UNION ALL SELECT 'ties', db, dscr FROM ties
           UNION ALL SELECT 'esta', db, dscr FROM esta)
SELECT lookup, {{normal:dscr}} AS normal, list_sort(list(DISTINCT dscr)) AS labels,
       count(DISTINCT db)::BIGINT AS databases, count(DISTINCT dscr)::BIGINT AS variants
FROM l WHERE dscr IS NOT NULL GROUP BY ALL
