-- Share of cases still without a ruling, by days since they were opened.
WITH dated AS (
  SELECT h.db, h.causid, {{date:h.febo}} AS day, lower(regexp_replace(t.dscr, '^\s+|\s+$', '', 'g')) = 'sentencia' AS ruling
  FROM hist h LEFT JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
  WHERE {{valid:h.febo}} AND {{date:h.febo}} <= {{as_of}}),
cases AS (SELECT db, causid, min(day) AS opened, min(day) FILTER (ruling) AS ruled FROM dated GROUP BY ALL),
ends AS (SELECT db, max(day) AS last FROM dated GROUP BY db),
times AS (
  SELECT db, (coalesce(ruled, last) - opened)::INTEGER AS days, count(*) AS n, count(ruled) AS ruled
  FROM cases JOIN ends USING (db) GROUP BY ALL),
at_risk AS (
  SELECT t.db, t.days, t.ruled, (SELECT sum(o.n) FROM times o WHERE o.db = t.db AND o.days >= t.days)::BIGINT AS at_risk
  FROM times t WHERE t.ruled > 0)
SELECT db, days, at_risk, ruled,
       product(1 - ruled / at_risk) OVER (PARTITION BY db ORDER BY days) AS pending_share
FROM at_risk
