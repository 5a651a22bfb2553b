-- Requested units' filings under the old and the new system.
WITH {{accepted}}, {{counted}}
SELECT db, unidad, sistema, count(*)::BIGINT AS total, min(febo) AS first_dia,
       max(febo) AS last_dia, count(DISTINCT febo)::BIGINT AS active_days
FROM counted GROUP BY ALL
