-- The periods in which each case held each status.
WITH entries AS (
  SELECT DISTINCT h.db, h.causid, h.histid, e.dscr AS estado, {{date:h.febo}} AS day
  FROM hist h JOIN esta e ON e.db = h.db AND e.estaid = h.estaid
  WHERE e.dscr IS NOT NULL AND {{valid:h.febo}}),
days AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY db, causid, day ORDER BY histid DESC) = 1),
runs AS (
  SELECT * FROM days
  QUALIFY lag(estado) OVER (PARTITION BY db, causid ORDER BY day) IS DISTINCT FROM estado)
SELECT db, causid, estado, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY db, causid ORDER BY day) - 1 AS DATE) AS valid_to
FROM runs
