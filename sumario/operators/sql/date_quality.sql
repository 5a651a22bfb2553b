-- Classes of the three text dates per database.
WITH v AS (SELECT db, 'febo' AS column_name, febo AS v FROM hist
           UNION ALL SELECT db, 'fepf', fepf FROM hist
           UNION ALL SELECT db, 'fefi', fefi FROM hist)
SELECT db, column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count,
  count(*) FILTER (WHERE v = '')::BIGINT AS empty_count,
  count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND NOT {{valid:v}})::BIGINT AS malformed_count,
  count(*) FILTER (WHERE {{valid:v}} AND {{date:v}} > {{as_of}})::BIGINT AS future_count,
  count(*) FILTER (WHERE {{valid:v}} AND {{date:v}} <= {{as_of}})::BIGINT AS valid_count
FROM v GROUP BY db, column_name
