-- For each Sunday to rebuild, its Thursday to Saturday days without any fact, and whether any is missing.
WITH f AS (SELECT DISTINCT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d, source_key FROM fact_box_office_daily),
s AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS sunday FROM f),
todo AS (SELECT sunday FROM s WHERE isodow(sunday) = 7
         AND NOT EXISTS (SELECT 1 FROM f WHERE f.d = s.sunday AND f.source_key = 2)),
gaps AS (SELECT t.sunday, CAST(t.sunday - k AS DATE) AS day FROM todo t, (VALUES (3), (2), (1)) v(k)
         WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.d = t.sunday - k))
SELECT t.sunday, coalesce(list_sort(list(g.day) FILTER (WHERE g.day IS NOT NULL)), []) AS missing,
       count(g.day) > 0 AS blocked
FROM todo t LEFT JOIN gaps g ON g.sunday = t.sunday GROUP BY t.sunday
