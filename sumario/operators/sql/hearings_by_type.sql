-- Distinct hearings per database and harmonized hearing type.
SELECT db, {{normal:tipo}} AS tipo_normal, coalesce(list_sort(list(DISTINCT tipo) FILTER (WHERE tipo IS NOT NULL)), []) AS labels,
       count(DISTINCT audiid)::BIGINT AS hearings, count(*)::BIGINT AS rows
FROM audiencias GROUP BY ALL
