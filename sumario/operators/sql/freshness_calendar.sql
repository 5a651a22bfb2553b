-- Freshness verdict of every audited database on every day of a range,
-- judged by the values recorded up to that day.
WITH {{audited}},
cal AS (SELECT CAST(unnest(generate_series({{from_day}}, {{to_day}}, INTERVAL 1 DAY)) AS DATE) AS as_of),
probe AS (SELECT c.as_of, a.db, a.family, strftime(c.as_of, '%Y%m%d') AS t,
                 CASE isodow(c.as_of) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS lb
          FROM cal c, audited a),
seen AS (
  SELECT p.*,
    (SELECT max(h.febo) FROM hist h WHERE h.db = p.db AND h.febo <= p.t) AS m1,
    (SELECT max(h.fepf) FROM hist h WHERE h.db = p.db AND h.fepf <= p.t) AS m2,
    (SELECT max(h.fefi) FROM hist h WHERE h.db = p.db AND h.fefi <= p.t) AS m3,
    (SELECT max(CAST(x.created_at AS DATE)) FROM audiencias x
      WHERE x.db = p.db AND CAST(x.created_at AS DATE) <= p.as_of) AS md
  FROM probe p)
SELECT as_of, db, family,
  CASE WHEN family = 'sae' THEN
       coalesce({{valid:m1}} AND CAST(try_strptime(m1, '%Y%m%d') AS DATE) >= as_of - lb, false)
    OR coalesce({{valid:m2}} AND CAST(try_strptime(m2, '%Y%m%d') AS DATE) >= as_of - lb, false)
    OR coalesce({{valid:m3}} AND CAST(try_strptime(m3, '%Y%m%d') AS DATE) >= as_of - lb, false)
  ELSE coalesce(md >= as_of - lb, false) END AS is_fresh
FROM seen
