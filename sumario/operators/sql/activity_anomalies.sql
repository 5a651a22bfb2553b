-- Weeks with less than half or more than twice the rows of the weeks before.
WITH days AS (
  SELECT db, date_trunc('week', {{date:febo}})::DATE AS week FROM hist WHERE {{valid:febo}}),
spans AS (
  SELECT db, min(week) AS first_week FROM days GROUP BY db),
weeks AS (
  SELECT db, unnest(generate_series(first_week::TIMESTAMP, date_trunc('week', {{as_of}}) - INTERVAL 7 DAY,
                                    INTERVAL 7 DAY))::DATE AS week FROM spans),
counts AS (
  SELECT w.db, w.week, count(d.week) AS rows
  FROM weeks w LEFT JOIN days d ON d.db = w.db AND d.week = w.week GROUP BY ALL),
judged AS (
  SELECT a.db, a.week, a.rows, median(b.rows)::DOUBLE AS expected
  FROM counts a JOIN counts b ON b.db = a.db AND b.week BETWEEN a.week - 56 AND a.week - 7
  GROUP BY ALL HAVING count(*) = 8)
SELECT db, week AS week_start, rows, expected,
       CASE WHEN rows * 2 < expected THEN 'low' ELSE 'high' END AS kind
FROM judged WHERE expected >= {{min_expected}} AND (rows * 2 < expected OR rows > expected * 2)
