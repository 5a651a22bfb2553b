-- Moves of cases between units, with the mean stay before the move.
WITH entries AS (
  SELECT DISTINCT h.db, h.causid, h.histid, j.dscr AS unit, {{date:h.febo}} AS day
  FROM hist h JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
  WHERE j.dscr IS NOT NULL AND {{valid:h.febo}}),
marked AS (
  SELECT *, lag(unit) OVER w AS from_unit FROM entries
  WINDOW w AS (PARTITION BY db, causid ORDER BY day, histid)),
numbered AS (
  SELECT *, count(*) FILTER (from_unit IS NULL OR from_unit <> unit) OVER w AS stay FROM marked
  WINDOW w AS (PARTITION BY db, causid ORDER BY day, histid)),
stays AS (
  SELECT db, causid, stay, any_value(unit) AS unit, min(day) AS since FROM numbered GROUP BY ALL)
SELECT a.db, a.unit AS from_unit, b.unit AS to_unit, count(*) AS transfers,
       count(DISTINCT a.causid) AS cases, avg(b.since - a.since) AS mean_days
FROM stays a JOIN stays b ON b.db = a.db AND b.causid = a.causid AND b.stay = a.stay + 1
GROUP BY ALL
