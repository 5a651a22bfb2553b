-- Filing types that follow each other in at least one in a hundred cases.
WITH entries AS (
  SELECT DISTINCT h.db, h.causid, h.histid, h.febo, t.dscr AS tipo
  FROM hist h JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
  WHERE t.dscr IS NOT NULL AND {{valid:h.febo}}),
placed AS (
  SELECT db, causid, tipo, row_number() OVER (PARTITION BY db, causid ORDER BY febo, histid) AS place FROM entries),
totals AS (
  SELECT db, count(*) AS n FROM (SELECT db, causid FROM entries GROUP BY ALL HAVING count(*) > 1) GROUP BY db),
pairs AS (
  SELECT a.db, a.causid, a.tipo AS a, b.tipo AS b, min(b.place) AS place
  FROM placed a JOIN placed b ON b.db = a.db AND b.causid = a.causid AND b.place > a.place GROUP BY ALL),
held AS (
  SELECT db, causid, [a, b] AS sequence FROM pairs
  UNION ALL
  SELECT DISTINCT p.db, p.causid, [p.a, p.b, c.tipo]
  FROM pairs p JOIN placed c ON c.db = p.db AND c.causid = p.causid AND c.place > p.place)
SELECT h.db, h.sequence, count(*) AS cases, count(*) / any_value(t.n) AS share
FROM held h JOIN totals t ON t.db = h.db
GROUP BY h.db, h.sequence HAVING count(*) / any_value(t.n) >= 0.01
