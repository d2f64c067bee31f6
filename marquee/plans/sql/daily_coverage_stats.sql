-- Per stored day: rows, gross, rows with a cinema count and the three smallest chart titles.
SELECT f.date_key, count(*) AS rows, sum(f.gross_eur)::BIGINT AS gross_total,
       count(*) FILTER (WHERE f.cinemas IS NOT NULL AND f.cinemas <> 0) AS with_cinemas,
       coalesce(list_sort(list(d.title_cineguru) FILTER (WHERE d.title_cineguru IS NOT NULL))[1:3], []) AS sample_titles
FROM fact_box_office_daily f LEFT JOIN dim_film d ON d.film_key = f.film_key
GROUP BY f.date_key
