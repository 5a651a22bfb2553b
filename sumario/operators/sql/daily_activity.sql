-- History rows per database and valid day.
SELECT db, {{date:febo}} AS day, count(*)::BIGINT AS rows
FROM hist WHERE {{valid:febo}} GROUP BY ALL
