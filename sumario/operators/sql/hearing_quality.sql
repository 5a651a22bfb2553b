-- Hearings table profile per database.
SELECT db, count(*)::BIGINT AS rows, count(DISTINCT audiid)::BIGINT AS hearings,
  count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS null_times,
  count(*) FILTER (WHERE CAST(created_at AS DATE) > {{as_of}})::BIGINT AS future_times,
  count(*) FILTER (WHERE isodow(created_at) >= 6)::BIGINT AS weekend_times
FROM audiencias GROUP BY db
