-- History rows per database and ISO weekday, with the share of the database.
WITH c AS (SELECT db, isodow({{date:febo}})::INTEGER AS weekday, count(*)::BIGINT AS rows
           FROM hist WHERE {{valid:febo}} GROUP BY ALL)
SELECT db, weekday, rows, rows / sum(rows) OVER (PARTITION BY db) AS share FROM c
