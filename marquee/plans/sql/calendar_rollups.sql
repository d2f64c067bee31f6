-- Preferred facts summed by cinema week, by weekend flag and by season.
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, d.film_id, f.source_key, f.gross_eur, f.admissions
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), p AS (
  SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day,
         row_number() OVER (PARTITION BY date_key, title_lower
                            ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
), x AS (
  SELECT *, CAST(day - CAST((isodow(day) + 3) % 7 AS INTEGER) AS DATE) AS week_start FROM p WHERE rn = 1
), c AS (
  SELECT *, isodow(day) IN (6, 7) AS weekend,
         CASE WHEN month(day) IN (12, 1, 2) THEN 'inverno' WHEN month(day) IN (3, 4, 5) THEN 'primavera'
              WHEN month(day) IN (6, 7, 8) THEN 'estate' ELSE 'autunno' END AS season
  FROM x
), t AS (
  SELECT 'week' AS grouping, strftime(week_start, '%Y-%m-%d') AS group_key, gross_eur, admissions, day FROM c
  UNION ALL SELECT 'weekend', CAST(weekend AS VARCHAR), gross_eur, admissions, day FROM c
  UNION ALL SELECT 'season', season, gross_eur, admissions, day FROM c
)
SELECT grouping, group_key, coalesce(sum(gross_eur), 0)::BIGINT AS gross, coalesce(sum(admissions), 0)::BIGINT AS admissions,
       count(DISTINCT day) AS days
FROM t GROUP BY ALL
