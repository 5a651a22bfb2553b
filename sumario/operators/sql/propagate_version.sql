-- The version table after applying every applied request.
WITH snaps AS (SELECT DISTINCT c.db FROM db_catalog c JOIN adju a ON a.db = c.db
               WHERE NOT c.is_template),
v AS (SELECT db, min(vers) AS vers, count(DISTINCT vers) AS n FROM adju GROUP BY db),
r AS (SELECT q.*, count(*) OVER (PARTITION BY q.target) AS copies,
             q.donor IS NOT NULL AND q.donor <> '' AS named,
             CASE WHEN strpos(q.target, '_') > 0 THEN
               (SELECT max(s.db) FROM snaps s
                 WHERE starts_with(s.db, left(q.target, strpos(q.target, '_'))) AND s.db < q.target)
             END AS previous
      FROM version_requests q),
d AS (SELECT r.*, CASE WHEN named THEN donor ELSE previous END AS donor_db FROM r),
s AS (SELECT d.*,
        CASE WHEN target NOT IN (SELECT db FROM snaps) THEN 'unknown_target'
             WHEN copies > 1 THEN 'duplicate_target'
             WHEN NOT named AND previous IS NULL THEN 'no_previous_snapshot'
             WHEN named AND donor NOT IN (SELECT db FROM snaps) THEN 'unknown_donor'
             WHEN coalesce((SELECT n FROM v WHERE v.db = d.donor_db), 0) <> 1 THEN 'ambiguous_donor_version'
             ELSE 'applied' END AS status
      FROM d),
outcomes AS (SELECT request_id, target, donor_db,
       CASE WHEN status = 'applied' THEN (SELECT vers FROM v WHERE v.db = s.donor_db) END AS new_vers,
       status
FROM s)
SELECT a.db, a.row_id, a.modulo, coalesce(o.new_vers, a.vers) AS vers
FROM adju a LEFT JOIN outcomes o ON o.target = a.db AND o.status = 'applied'
