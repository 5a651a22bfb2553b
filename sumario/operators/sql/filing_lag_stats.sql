-- Days from first to third date: rows, mean, discrete median and 90th percentile, max.
WITH l AS (SELECT db, datediff('day', {{date:febo}}, {{date:fefi}}) AS lag
           FROM hist WHERE {{valid:febo}} AND {{valid:fefi}}),
u AS (SELECT db, lag, row_number() OVER (PARTITION BY db ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY db) AS n
      FROM l WHERE lag >= 0)
SELECT db, count(*)::BIGINT AS rows, avg(lag)::DOUBLE AS mean_days,
       max(CASE WHEN rn = ceil(n * 0.5) THEN lag END)::INTEGER AS p50_days,
       max(CASE WHEN rn = ceil(n * 0.9) THEN lag END)::INTEGER AS p90_days,
       max(lag)::INTEGER AS max_days
FROM u GROUP BY db
