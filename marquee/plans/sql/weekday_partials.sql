-- Per following Sunday and lower-cased title: Thursday-to-Saturday gross, Saturday cinemas and row count.
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, f.source_key, f.gross_eur, f.cinemas
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), p AS (
  SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day,
         row_number() OVER (PARTITION BY date_key, title_lower
                            ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
)
SELECT CAST(day + CAST(7 - isodow(day) AS INTEGER) AS DATE) AS sunday, title_lower,
       sum(coalesce(gross_eur, 0))::BIGINT AS gross_thu_sat,
       max(CASE WHEN isodow(day) = 6 THEN cinemas END) AS sat_cinemas,
       CAST(count(*) AS INTEGER) AS days
FROM p WHERE rn = 1 AND isodow(day) IN (4, 5, 6) GROUP BY ALL
