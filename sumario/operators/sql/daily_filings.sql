-- Incoming filings per requested unit and filing day as stored.
WITH {{accepted}}, {{counted}}
SELECT db, unidad, febo AS dia, tipo_escrito, estado, sistema, count(*)::BIGINT AS total
FROM counted GROUP BY ALL
