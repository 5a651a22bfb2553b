-- Hearings per database and hour of day, with the share of the database.
WITH h AS (SELECT DISTINCT db, audiid, created_at FROM audiencias WHERE created_at IS NOT NULL),
c AS (SELECT db, hour(created_at)::INTEGER AS hour, count(*)::BIGINT AS hearings FROM h GROUP BY ALL)
SELECT db, hour, hearings, hearings / sum(hearings) OVER (PARTITION BY db) AS share FROM c
