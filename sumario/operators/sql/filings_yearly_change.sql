-- Yearly incoming filings next to the previous year's.
WITH {{incoming}},
y AS (SELECT db, unidad, left(febo, 4) AS anio, count(*)::BIGINT AS total
      FROM incoming GROUP BY ALL)
SELECT a.db, a.unidad, a.anio, a.total, b.total AS previous_total,
       a.total - b.total AS change
FROM y a LEFT JOIN y b
  ON b.db = a.db AND b.unidad = a.unidad
 AND regexp_full_match(a.anio, '[0-9]{4}')
 AND b.anio = lpad(CAST(CAST(a.anio AS INTEGER) - 1 AS VARCHAR), 4, '0')
