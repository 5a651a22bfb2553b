-- Labels a database's lookup gives to two or more ids.
WITH l AS (SELECT 'juzg' AS lookup, db, dscr, juzgid AS id FROM juzg
           UNION ALL SELECT 'ties', db, dscr, tiesid FROM ties
           UNION ALL SELECT 'esta', db, dscr, estaid FROM esta)
SELECT lookup, db, dscr, list_sort(list(DISTINCT id)) AS ids
FROM l WHERE dscr IS NOT NULL GROUP BY lookup, db, dscr HAVING count(DISTINCT id) >= 2
