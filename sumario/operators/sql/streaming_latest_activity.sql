-- Latest history dates and hearing time of every database with rows.
WITH d AS (SELECT db FROM hist UNION SELECT db FROM audiencias)
SELECT d.db, h.febo, h.fepf, h.fefi, a.created_at
FROM d
LEFT JOIN (SELECT db, max(febo) AS febo, max(fepf) AS fepf, max(fefi) AS fefi FROM hist GROUP BY db) h
  ON h.db = d.db
LEFT JOIN (SELECT db, max(created_at) AS created_at FROM audiencias GROUP BY db) a ON a.db = d.db
