-- Facts whose running total is below the previous non-null total of the same film and source.
WITH f AS (
  SELECT DISTINCT film_key, source_key, date_key, total_gross_eur
  FROM fact_box_office_daily WHERE total_gross_eur IS NOT NULL
), l AS (
  SELECT *, lag(date_key) OVER w AS prev_date_key, lag(total_gross_eur) OVER w AS prev_total
  FROM f WINDOW w AS (PARTITION BY film_key, source_key ORDER BY date_key)
)
SELECT film_key, source_key, date_key, prev_date_key, total_gross_eur, prev_total
FROM l WHERE total_gross_eur < prev_total
