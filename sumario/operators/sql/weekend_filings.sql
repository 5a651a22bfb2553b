-- Share of history rows dated on a Saturday or Sunday.
SELECT db, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE isodow({{date:febo}}) >= 6)::BIGINT AS weekend_rows,
       count(*) FILTER (WHERE isodow({{date:febo}}) >= 6) / count(*) AS weekend_share
FROM hist WHERE {{valid:febo}} GROUP BY db
