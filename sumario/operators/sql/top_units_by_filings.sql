-- Three busiest units per database and year.
WITH {{incoming}},
y AS (SELECT db, left(febo, 4) AS anio, unidad, count(*)::BIGINT AS total
      FROM incoming GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY db, anio ORDER BY total DESC, unidad) AS rank
      FROM y)
SELECT db, anio, rank::INTEGER AS rank, unidad, total FROM r WHERE rank <= 3
