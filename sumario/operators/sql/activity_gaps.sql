-- Runs of at least min_weekdays weekdays without activity, weekends skipped.
WITH act AS (SELECT DISTINCT db, {{date:febo}} AS d FROM hist WHERE {{valid:febo}}),
b AS (SELECT db, min(d) AS lo, max(d) AS hi FROM act GROUP BY db),
cal AS (SELECT db, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
w AS (SELECT c.db, c.d, row_number() OVER (PARTITION BY c.db ORDER BY c.d) AS k,
             a.d IS NOT NULL AS active
      FROM cal c LEFT JOIN act a ON a.db = c.db AND a.d = c.d
      WHERE isodow(c.d) <= 5),
idle AS (SELECT db, d, k - row_number() OVER (PARTITION BY db ORDER BY d) AS g
         FROM w WHERE NOT active)
SELECT db, min(d) AS gap_start, max(d) AS gap_end, count(*)::INTEGER AS weekdays
FROM idle GROUP BY db, g HAVING count(*) >= {{min_weekdays}}
