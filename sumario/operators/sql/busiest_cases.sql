-- Ten cases with most distinct entries per database.
WITH c AS (SELECT db, causid, count(DISTINCT histid)::BIGINT AS entries, max(febo) AS last_febo
           FROM hist GROUP BY db, causid),
r AS (SELECT *, row_number() OVER (PARTITION BY db ORDER BY entries DESC, causid) AS rank FROM c)
SELECT db, rank::INTEGER AS rank, causid, entries, last_febo FROM r WHERE rank <= 10
