-- Thursday, Friday and Saturday facts with the Sunday after them and the film's chart title.
WITH f AS (SELECT DISTINCT date_key, film_key, source_key, gross_eur, cinemas FROM fact_box_office_daily),
d AS (SELECT f.*, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS row_date FROM f)
SELECT CAST(d.row_date + CAST(7 - isodow(d.row_date) AS INTEGER) AS DATE) AS sunday, d.row_date, d.film_key, d.source_key,
       m.title_cineguru AS title, d.gross_eur, d.cinemas
FROM d JOIN dim_film m ON m.film_key = d.film_key
WHERE isodow(d.row_date) IN (4, 5, 6)
