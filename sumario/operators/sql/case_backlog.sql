-- Cases opened, ruled on and pending per database and year.
WITH cases AS (
  SELECT h.db, h.causid, min({{date:h.febo}}) AS opened,
         min({{date:h.febo}}) FILTER (lower(regexp_replace(t.dscr, '^\s+|\s+$', '', 'g')) = 'sentencia') AS ruled
  FROM hist h LEFT JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
  WHERE {{valid:h.febo}} GROUP BY ALL),
years AS (SELECT db, year(opened) AS anio FROM cases UNION SELECT db, year(ruled) FROM cases WHERE ruled IS NOT NULL)
SELECT y.db, y.anio::INTEGER AS anio,
       count(*) FILTER (year(c.opened) = y.anio) AS opened,
       count(*) FILTER (year(c.ruled) = y.anio) AS ruled,
       count(*) FILTER (year(c.opened) <= y.anio AND (c.ruled IS NULL OR year(c.ruled) > y.anio)) AS pending,
       (quantile_disc(c.ruled - c.opened, 0.5) FILTER (year(c.ruled) = y.anio))::INTEGER AS median_days
FROM years y JOIN cases c ON c.db = y.db GROUP BY y.db, y.anio
