-- Films and film-days per cinema week and distributor valid on each preferred fact's date.
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, d.film_id, f.source_key, f.gross_eur
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), p AS (
  SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day,
         row_number() OVER (PARTITION BY date_key, title_lower
                            ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
), x AS (
  SELECT *, CAST(day - CAST((isodow(day) + 3) % 7 AS INTEGER) AS DATE) AS week_start FROM p WHERE rn = 1
), n AS (
  SELECT x.week_start, x.film_id, coalesce(dd.name, 'unknown') AS distributor
  FROM x LEFT JOIN dim_film v ON v.film_id = x.film_id AND x.day BETWEEN v.valid_from AND v.valid_to
         LEFT JOIN dim_distributor dd ON dd.distributor_key = v.distributor_key
)
SELECT week_start, distributor, count(DISTINCT film_id) AS films, count(*) AS film_days
FROM n GROUP BY ALL
