-- Chains of near-identical normal forms per lookup, as connected components.
WITH RECURSIVE n AS (
  SELECT DISTINCT lookup, {{normal:dscr}} AS normal FROM (
    SELECT 'juzg' AS lookup, dscr FROM juzg UNION ALL SELECT 'ties', dscr FROM ties
    UNION ALL SELECT 'esta', dscr FROM esta) WHERE dscr IS NOT NULL),
e AS (SELECT a.lookup, a.normal AS x, b.normal AS y FROM n a JOIN n b
        ON a.lookup = b.lookup AND levenshtein(a.normal, b.normal) <= {{max_distance}}),
reach(lookup, x, y) AS (
  SELECT lookup, x, y FROM e
  UNION
  SELECT r.lookup, r.x, e.y FROM reach r JOIN e ON e.lookup = r.lookup AND e.x = r.y)
SELECT lookup, x AS normal, min(y) AS group_id, count(DISTINCT y)::BIGINT AS group_size
FROM reach GROUP BY lookup, x
