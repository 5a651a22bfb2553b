-- Version label per database and whether its version table is uniform.
SELECT db, min(vers) AS vers, count(DISTINCT vers)::BIGINT AS distinct_versions,
       count(*) FILTER (WHERE vers IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS total_rows
FROM adju GROUP BY db
