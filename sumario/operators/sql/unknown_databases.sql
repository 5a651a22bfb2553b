-- Fleet-table rows whose database is not a real catalog name.
WITH t AS (SELECT 'hist' AS table_name, db FROM hist UNION ALL SELECT 'juzg', db FROM juzg
           UNION ALL SELECT 'ties', db FROM ties UNION ALL SELECT 'esta', db FROM esta
           UNION ALL SELECT 'audiencias', db FROM audiencias UNION ALL SELECT 'adju', db FROM adju)
SELECT table_name, db, count(*)::BIGINT AS rows FROM t
WHERE db IS NULL OR db NOT IN (SELECT db FROM db_catalog WHERE NOT is_template)
GROUP BY table_name, db
