-- Latest hearing time per real database.
SELECT c.db, m.created_at
FROM db_catalog c
LEFT JOIN (SELECT db, max(created_at) AS created_at FROM audiencias GROUP BY db) m
  ON m.db = c.db
WHERE NOT c.is_template
