-- Sundays in the fact span and whether no grid-source fact exists on them.
WITH f AS (SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d, source_key FROM fact_box_office_daily),
s AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS sunday FROM f)
SELECT sunday, NOT EXISTS (SELECT 1 FROM f WHERE f.d = s.sunday AND f.source_key = 2) AS rebuild
FROM s WHERE isodow(sunday) = 7
