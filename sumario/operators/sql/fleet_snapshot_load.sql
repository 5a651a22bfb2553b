-- Rows loaded per real database and fleet table, 0 when it has none.
WITH real AS (SELECT db FROM db_catalog WHERE NOT is_template),
t AS (SELECT * FROM (VALUES ('hist'), ('juzg'), ('ties'), ('esta'), ('audiencias'), ('adju')) v(table_name)),
c AS (SELECT 'hist' AS table_name, db, count(*) AS n FROM hist GROUP BY db
      UNION ALL SELECT 'juzg', db, count(*) FROM juzg GROUP BY db
      UNION ALL SELECT 'ties', db, count(*) FROM ties GROUP BY db
      UNION ALL SELECT 'esta', db, count(*) FROM esta GROUP BY db
      UNION ALL SELECT 'audiencias', db, count(*) FROM audiencias GROUP BY db
      UNION ALL SELECT 'adju', db, count(*) FROM adju GROUP BY db)
SELECT r.db, t.table_name, coalesce(c.n, 0)::BIGINT AS row_count
FROM real r CROSS JOIN t LEFT JOIN c ON c.db = r.db AND c.table_name = t.table_name
