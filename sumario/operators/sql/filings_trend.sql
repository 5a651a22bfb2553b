-- Least-squares monthly trend per unit, empty months counting as zero.
WITH {{incoming}},
d AS (SELECT db, unidad, {{date:febo}} AS day FROM incoming WHERE {{valid:febo}}),
m AS (SELECT db, unidad, (year(day) - 2019) * 12 + month(day) - 1 AS x, count(*) AS y
      FROM d GROUP BY ALL),
span AS (SELECT db, unidad, unnest(generate_series(0, mx)) AS x
          FROM (SELECT db, unidad, max(x) AS mx FROM m GROUP BY db, unidad) t),
filled AS (SELECT s.db, s.unidad, s.x, coalesce(m.y, 0) AS y
           FROM span s LEFT JOIN m USING (db, unidad, x))
SELECT db, unidad, count(*)::INTEGER AS months,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) ELSE max(y) END::DOUBLE AS intercept
FROM filled GROUP BY ALL
