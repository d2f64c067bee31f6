-- Per film: best rank, the first date at that rank, and distinct chart days.
WITH f AS (SELECT DISTINCT film_key, rank, date_key,
                  strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d
           FROM fact_box_office_daily)
SELECT film_key, min(rank) AS best_rank,
       arg_min(d, (rank, d)) AS first_best,
       count(DISTINCT date_key) AS chart_days
FROM f GROUP BY film_key
