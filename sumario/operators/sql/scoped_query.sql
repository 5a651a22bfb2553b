-- The default ad hoc query, run on the rows of one database only.
WITH h AS (SELECT * FROM hist WHERE db = {{scoped_db}}),
j AS (SELECT * FROM juzg WHERE db = {{scoped_db}})
SELECT j.dscr AS unidad, left(h.febo, 4) AS anio, count(*) AS filas
FROM h LEFT JOIN j ON j.juzgid = h.juzgid
GROUP BY j.dscr, left(h.febo, 4)
