-- Distinct hearings per database and day.
SELECT db, CAST(created_at AS DATE) AS day, count(DISTINCT audiid)::BIGINT AS hearings
FROM audiencias WHERE created_at IS NOT NULL GROUP BY ALL
