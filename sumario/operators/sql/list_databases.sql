-- Real databases with snapshot family and report and audit scope.
SELECT db, CASE WHEN strpos(db, '_') > 0 THEN left(db, strpos(db, '_')) ELSE '' END AS family,
       {{in_report:db}} AS in_report, {{in_audit:db}} AS in_audit
FROM db_catalog WHERE NOT is_template
