-- Units with incoming filings that no accepted parameter row requests.
WITH {{accepted}}, {{incoming}}
SELECT db, unidad, count(*)::BIGINT AS total, max(febo) AS last_febo
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.db = i.db AND a.unidad = i.unidad)
GROUP BY ALL
