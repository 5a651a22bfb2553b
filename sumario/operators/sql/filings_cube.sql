-- Filings and cases at every level of place, time and status.
WITH {{incoming}},
filings AS (
  SELECT i.db, i.unidad, left(i.febo, 4) AS anio, {{period:febo}} AS cuatrimestre, e.dscr AS estado, i.causid
  FROM incoming i LEFT JOIN esta e ON e.db = i.db AND e.estaid = i.estaid)
SELECT CASE WHEN grouping(unidad) = 0 THEN 'unit' WHEN grouping(db) = 0 THEN 'db' ELSE 'fleet' END AS place,
       CASE WHEN grouping(cuatrimestre) = 0 THEN 'period' WHEN grouping(anio) = 0 THEN 'year' ELSE 'all' END AS time,
       grouping(estado) = 0 AS by_status, db, unidad, anio, cuatrimestre, estado,
       count(*)::BIGINT AS total, count(DISTINCT (db, causid))::BIGINT AS cases
FROM filings
GROUP BY GROUPING SETS (
  (), (anio), (anio, cuatrimestre), (db), (db, anio), (db, anio, cuatrimestre),
  (db, unidad), (db, unidad, anio), (db, unidad, anio, cuatrimestre),
  (estado), (anio, estado), (anio, cuatrimestre, estado), (db, estado), (db, anio, estado), (db, anio, cuatrimestre, estado),
  (db, unidad, estado), (db, unidad, anio, estado), (db, unidad, anio, cuatrimestre, estado))
HAVING count(*) > 0
