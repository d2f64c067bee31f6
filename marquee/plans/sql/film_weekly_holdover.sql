-- Gross per film and cinema week (Thursday to Wednesday) over preferred facts, with the ratio to the week before.
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, d.film_id, f.source_key, f.gross_eur
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), p AS (
  SELECT *, row_number() OVER (PARTITION BY date_key, title_lower
                               ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
), d AS (
  SELECT film_id, date_key, gross_eur, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day FROM p WHERE rn = 1
), w AS (
  SELECT film_id, CAST(day - CAST((isodow(day) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
         sum(gross_eur)::BIGINT AS gross, count(DISTINCT date_key)::BIGINT AS days
  FROM d GROUP BY ALL
), l AS (
  SELECT *, lag(week_start) OVER o AS pw, lag(gross) OVER o AS pg
  FROM w WINDOW o AS (PARTITION BY film_id ORDER BY week_start)
)
SELECT film_id, week_start, gross, days,
       CASE WHEN pw = week_start - INTERVAL 7 DAY THEN pg END AS prev_gross,
       CASE WHEN pw = week_start - INTERVAL 7 DAY AND pg <> 0 THEN gross::DOUBLE / pg END AS holdover
FROM l
