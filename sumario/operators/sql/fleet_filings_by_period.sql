-- Incoming filings of every reported unit by year, period and type.
WITH {{incoming}}
SELECT db, unidad, left(febo, 4) AS anio, {{period:febo}} AS cuatrimestre, tipo_escrito,
       count(*)::BIGINT AS total
FROM incoming GROUP BY ALL
