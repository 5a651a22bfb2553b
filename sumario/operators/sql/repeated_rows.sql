-- Rows, distinct rows and extra copies per table and database.
WITH a AS (SELECT 'hist' AS table_name, db, count(*) AS rows FROM hist GROUP BY db
           UNION ALL SELECT 'audiencias', db, count(*) FROM audiencias GROUP BY db),
d AS (SELECT 'hist' AS table_name, db, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM hist) GROUP BY db
      UNION ALL SELECT 'audiencias', db, count(*) FROM (SELECT DISTINCT * FROM audiencias) GROUP BY db)
SELECT a.table_name, a.db, a.rows::BIGINT AS rows, d.distinct_rows::BIGINT AS distinct_rows,
       (a.rows - d.distinct_rows)::BIGINT AS extra_copies
FROM a JOIN d ON d.table_name = a.table_name AND d.db = a.db
