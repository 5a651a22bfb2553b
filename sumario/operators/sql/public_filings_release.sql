-- Filings by unit and period for publication, with small counts hidden.
WITH {{incoming}},
filings AS (
  SELECT db, unidad, left(febo, 4) AS anio, {{period:febo}} AS cuatrimestre, tipo_escrito, count(*) AS total
  FROM incoming GROUP BY ALL),
groups AS (
  SELECT db, anio, cuatrimestre, tipo_escrito, sum(total)::BIGINT AS everything,
         count(*) FILTER (total < 5) = 1 OR coalesce(sum(total) FILTER (total < 5) < 5, false) AS too_few,
         arg_min(unidad, (total, unidad)) FILTER (total >= 5) AS next_unit
  FROM filings GROUP BY ALL)
SELECT f.db, f.unidad, f.anio, f.cuatrimestre, f.tipo_escrito,
       CASE WHEN f.total >= 5 AND NOT (g.too_few AND f.unidad = g.next_unit) THEN f.total END AS total
FROM filings f JOIN groups g USING (db, anio, cuatrimestre, tipo_escrito)
UNION ALL
SELECT db, NULL, anio, cuatrimestre, tipo_escrito, CASE WHEN NOT (too_few AND next_unit IS NULL) THEN everything END
FROM groups
