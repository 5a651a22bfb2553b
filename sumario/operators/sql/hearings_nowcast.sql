-- Hearings delivered and expected per database, week and week of knowledge.
WITH hearings AS (
  SELECT db, date_trunc('week', created_at)::DATE AS week, date_trunc('week', delivered_on)::DATE AS arrived
  FROM (SELECT DISTINCT db, audiid, created_at, delivered_on FROM hearing_deliveries)
  QUALIFY row_number() OVER (PARTITION BY db, audiid ORDER BY delivered_on) = 1),
span AS (
  SELECT date_trunc('week', min(delivered_on))::DATE AS first, date_trunc('week', max(delivered_on))::DATE AS last
  FROM hearing_deliveries),
weeks AS (SELECT unnest(range((last - first) // 7 + 1)) AS number, first, last FROM span),
cells AS (
  SELECT d.db, w.first - 7 + 7 * w.number::INT AS week, k.number::INT + 1 AS lag, count(h.week) AS n
  FROM (SELECT DISTINCT db FROM hearing_deliveries) d CROSS JOIN weeks w CROSS JOIN weeks k
  LEFT JOIN hearings h ON h.db = d.db AND h.week = w.first - 7 + 7 * w.number::INT
       AND h.arrived <= w.first - 7 + 7 * (w.number + k.number + 1)::INT
  GROUP BY ALL),
factors AS (
  SELECT a.db, w.first + 7 * w.number::INT AS known, a.lag, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS factor
  FROM weeks w JOIN cells a ON a.week + 7 * (a.lag + 1) <= w.first + 7 * w.number::INT
  JOIN cells b ON b.db = a.db AND b.week = a.week AND b.lag = a.lag + 1
  GROUP BY ALL)
SELECT c.db, c.week AS week_start, c.week + 7 * c.lag AS known_week, c.n AS delivered,
       c.n * coalesce((SELECT product(f.factor) FROM factors f
                       WHERE f.db = c.db AND f.known = c.week + 7 * c.lag AND f.lag >= c.lag), 1)::DOUBLE AS expected
FROM cells c CROSS JOIN span s WHERE c.week + 7 * c.lag <= s.last
