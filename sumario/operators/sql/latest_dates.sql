-- Greatest stored value of each text date per real database.
SELECT c.db, m.febo, m.fepf, m.fefi
FROM db_catalog c
LEFT JOIN (SELECT db, max(febo) AS febo, max(fepf) AS fepf, max(fefi) AS fefi
           FROM hist GROUP BY db) m ON m.db = c.db
WHERE NOT c.is_template
