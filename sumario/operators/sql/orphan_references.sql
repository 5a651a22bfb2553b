-- Rows whose unit, type or status id has no lookup row in their own database.
WITH r AS (
  SELECT h.db, 'juzgid' AS id_column, h.juzgid AS id,
         h.juzgid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM juzg x WHERE x.db = h.db AND x.juzgid = h.juzgid) AS orphan
  FROM hist h
  UNION ALL
  SELECT h.db, 'tiesid', h.tiesid,
         h.tiesid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ties x WHERE x.db = h.db AND x.tiesid = h.tiesid)
  FROM hist h
  UNION ALL
  SELECT h.db, 'estaid', h.estaid,
         h.estaid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM esta x WHERE x.db = h.db AND x.estaid = h.estaid)
  FROM hist h)
SELECT db, id_column, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(*) FILTER (WHERE orphan)::BIGINT AS orphan_rows,
       count(DISTINCT id) FILTER (WHERE orphan)::BIGINT AS orphan_ids
FROM r GROUP BY db, id_column
