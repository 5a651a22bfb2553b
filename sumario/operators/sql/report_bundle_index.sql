-- Members of the filings-report bundle with display labels and row counts.
WITH {{accepted}}, {{counted}},
report AS (SELECT db, unidad, left(febo, 4) AS anio, {{period:febo}} AS cuatrimestre,
                  tipo_escrito, estado, sistema, count(*) AS total
           FROM counted GROUP BY ALL),
members AS (
  SELECT a.db || '/' || a.unidad AS name,
         (SELECT count(*) FROM report r WHERE r.db = a.db AND r.unidad = a.unidad) AS row_count
  FROM accepted a
  UNION ALL SELECT 'merged', (SELECT count(*) FROM report)
  UNION ALL SELECT 'metadata', (SELECT count(*) FROM accepted))
SELECT name, left(name, 31) AS label, row_count::BIGINT AS row_count FROM members
