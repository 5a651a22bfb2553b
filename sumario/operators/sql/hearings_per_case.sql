-- How many cases had one, two, three or more hearings, per database.
WITH c AS (SELECT db, causid, count(DISTINCT audiid)::BIGINT AS hearings
           FROM audiencias GROUP BY db, causid)
SELECT db, hearings, count(*)::BIGINT AS cases FROM c GROUP BY db, hearings
