-- Parameter rows the filings report must not run, with the first reason.
SELECT db, unidad, fecha_implementacion, reason FROM (
  SELECT db, unidad, fecha_implementacion,
    CASE WHEN db IS NULL OR NOT coalesce(known, false) THEN 'unknown_db'
         WHEN NOT {{in_report:db}} THEN 'excluded_db'
         WHEN unidad IS NULL OR unidad = '' THEN 'missing_unit'
         WHEN copies > 1 THEN 'duplicate_key'
         WHEN NOT {{valid:fecha_implementacion}} THEN 'bad_cutover'
    END AS reason
  FROM (SELECT u.*, count(*) OVER (PARTITION BY u.db, u.unidad) AS copies,
               u.db IN (SELECT db FROM db_catalog WHERE NOT is_template) AS known
        FROM unit_params u) p) r
WHERE reason IS NOT NULL
