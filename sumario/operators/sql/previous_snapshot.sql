-- Predecessor of each snapshot in its family, by text order.
WITH s AS (SELECT db, left(db, strpos(db, '_')) AS family
           FROM db_catalog WHERE NOT is_template AND strpos(db, '_') > 0)
SELECT s.db, s.family,
       (SELECT max(c.db) FROM db_catalog c
         WHERE NOT c.is_template AND starts_with(c.db, s.family) AND c.db < s.db) AS previous_db
FROM s
