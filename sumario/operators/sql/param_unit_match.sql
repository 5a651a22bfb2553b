-- Accepted parameter rows: exact unit match and near matches of the same normal form.
WITH {{accepted}}
SELECT a.db, a.unidad, a.fecha_implementacion,
       EXISTS (SELECT 1 FROM juzg j WHERE j.db = a.db AND j.dscr = a.unidad) AS found,
       coalesce((SELECT list_sort(list(DISTINCT j.dscr)) FROM juzg j
                  WHERE j.db = a.db AND j.dscr IS NOT NULL AND j.dscr <> a.unidad
                    AND {{normal:j.dscr}} = {{normal:a.unidad}}), []) AS near_matches
FROM accepted a
