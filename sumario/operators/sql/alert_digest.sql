-- All alerts of the day in one text, 'oga' first, or the all-clear.
WITH {{audited}},
lb AS (SELECT CASE isodow({{as_of}}) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS n),
days AS (SELECT CAST({{as_of}} - CAST(i AS INTEGER) AS DATE) AS d,
                strftime(CAST({{as_of}} - CAST(i AS INTEGER) AS DATE), '%Y%m%d') AS t
         FROM lb, range(0, 4) r(i) WHERE i <= lb.n),
tm AS (SELECT db, max(febo) AS febo, max(fepf) AS fepf, max(fefi) AS fefi FROM hist GROUP BY db),
cm AS (SELECT db, max(created_at) AS created_at FROM audiencias GROUP BY db),
audit AS (
SELECT a.db, a.family,
       CASE WHEN a.family = 'sae' THEN tm.febo END AS febo,
       CASE WHEN a.family = 'sae' THEN tm.fepf END AS fepf,
       CASE WHEN a.family = 'sae' THEN tm.fefi END AS fefi,
       CASE WHEN a.family = 'oga' THEN cm.created_at END AS created_at,
       CASE WHEN a.family = 'sae'
            THEN coalesce(tm.febo IN (SELECT t FROM days), false)
              OR coalesce(tm.fepf IN (SELECT t FROM days), false)
              OR coalesce(tm.fefi IN (SELECT t FROM days), false)
            ELSE coalesce(CAST(cm.created_at AS DATE) IN (SELECT d FROM days), false)
       END AS is_fresh
FROM audited a LEFT JOIN tm ON tm.db = a.db LEFT JOIN cm ON cm.db = a.db),
alerts AS (SELECT db, family,
  CASE WHEN family = 'oga'
    THEN 'La base ' || db || ' no está actualizada, último movimiento:  '
         || coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN strftime(created_at, '%f') <> '000000'
                    THEN '.' || strftime(created_at, '%f') ELSE '' END, 'null') || ' '
    ELSE 'La base ' || db || ' no está actualizada, último movimiento: febo: '
         || coalesce(febo, 'null') || ' ,fepf: ' || coalesce(fepf, 'null')
         || ', fefi: ' || coalesce(fefi, 'null') || ' '
  END AS message
FROM audit WHERE NOT is_fresh)
SELECT coalesce(string_agg(message, '' ORDER BY CASE WHEN family = 'oga' THEN 0 ELSE 1 END, db),
                'Todas las bases estan actualizadas') AS message
FROM alerts
