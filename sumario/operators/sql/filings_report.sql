-- Incoming filings per requested unit, year, period, type, status and system.
WITH {{accepted}}, {{counted}}
SELECT db, unidad, left(febo, 4) AS anio, {{period:febo}} AS cuatrimestre,
       tipo_escrito, estado, sistema, count(*)::BIGINT AS total
FROM counted GROUP BY ALL
