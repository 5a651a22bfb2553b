-- Snapshots whose version differs from the previous snapshot's.
WITH s AS (SELECT db, left(db, strpos(db, '_')) AS family
           FROM db_catalog WHERE NOT is_template AND strpos(db, '_') > 0),
p AS (SELECT s.db, s.family,
             (SELECT max(c.db) FROM db_catalog c
               WHERE NOT c.is_template AND starts_with(c.db, s.family) AND c.db < s.db) AS previous_db
      FROM s),
v AS (SELECT db, min(vers) AS vers FROM adju GROUP BY db)
SELECT p.db, p.family, p.previous_db, a.vers, b.vers AS previous_vers,
       coalesce((a.vers IS NULL) <> (b.vers IS NULL) OR a.vers <> b.vers, false) AS changed
FROM p LEFT JOIN v a ON a.db = p.db LEFT JOIN v b ON b.db = p.previous_db
