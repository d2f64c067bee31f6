-- One fact per day and lower-cased film title: the grid source first, then the lowest film key.
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, f.source_key, f.gross_eur, f.cinemas
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date_key, title_lower
                               ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
)
SELECT date_key, title_lower, film_key, source_key, gross_eur, cinemas FROM r WHERE rn = 1
