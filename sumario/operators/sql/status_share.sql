-- Share of each status among a unit's yearly incoming filings.
WITH {{incoming}},
c AS (SELECT i.db, i.unidad, left(i.febo, 4) AS anio, e.dscr AS estado, count(*)::BIGINT AS total
      FROM incoming i LEFT JOIN esta e ON e.db = i.db AND e.estaid = i.estaid GROUP BY ALL)
SELECT db, unidad, anio, estado, total,
       total / sum(total) OVER (PARTITION BY db, unidad, anio) AS share
FROM c
