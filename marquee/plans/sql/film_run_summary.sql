-- Per film (all versions): first and last chart day, days, summed gross and the last stored running total.
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, d.film_id, f.source_key,
         f.gross_eur, f.total_gross_eur
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), p AS (
  SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day,
         row_number() OVER (PARTITION BY date_key, title_lower
                            ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
)
SELECT film_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT date_key) AS days,
       sum(gross_eur)::BIGINT AS gross_sum,
       arg_max(total_gross_eur, (date_key, source_key)) FILTER (WHERE total_gross_eur IS NOT NULL) AS last_total
FROM p WHERE rn = 1 GROUP BY film_id
