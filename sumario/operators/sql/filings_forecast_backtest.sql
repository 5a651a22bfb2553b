-- The forecast of the last complete period before a day, next to what came.
WITH {{incoming}},
held AS (
  SELECT (year({{as_of}}) - 2019) * 3 + (month({{as_of}}) - 1) // 4 - 1 AS period),
counts AS (
  SELECT db, unidad, (year({{date:febo}}) - 2019) * 3 + (month({{date:febo}}) - 1) // 4 AS x, count(*) AS y
  FROM incoming WHERE {{valid:febo}} GROUP BY ALL),
units AS (SELECT DISTINCT db, unidad FROM counts, held WHERE x < period),
filled AS (
  SELECT u.db, u.unidad, p.x, coalesce(c.y, 0) AS y
  FROM units u CROSS JOIN (SELECT unnest(range(period)) AS x FROM held) p
  LEFT JOIN counts c ON c.db = u.db AND c.unidad = u.unidad AND c.x = p.x),
fitted AS (
  SELECT db, unidad, coalesce(regr_slope(y, x), 0) AS slope, avg(y) AS mean_y, avg(x) AS mean_x
  FROM filled GROUP BY ALL),
predicted AS (
  SELECT f.db, f.unidad, period, greatest(mean_y + slope * (period - mean_x), 0)::DOUBLE AS forecast
  FROM fitted f, held)
SELECT p.db, p.unidad, (2019 + period // 3)::VARCHAR AS anio, (period % 3 + 1)::VARCHAR AS cuatrimestre,
       coalesce(c.y, 0)::BIGINT AS actual, forecast, forecast - coalesce(c.y, 0) AS error
FROM predicted p LEFT JOIN counts c ON c.db = p.db AND c.unidad = p.unidad AND c.x = period
