-- Incoming filings per harmonized unit name and year across the fleet.
WITH {{incoming}}
SELECT {{normal:unidad}} AS normal, left(febo, 4) AS anio,
       count(DISTINCT db)::BIGINT AS databases, count(*)::BIGINT AS total
FROM incoming GROUP BY ALL
