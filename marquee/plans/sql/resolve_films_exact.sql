-- Lowest current film key whose lower-cased chart title equals the lower-cased raw title.
SELECT t.title, min(d.film_key) AS film_key
FROM (SELECT DISTINCT title FROM chart_csv WHERE title IS NOT NULL) t
LEFT JOIN dim_film d ON d.is_current AND lower(d.title_cineguru) = lower(t.title)
GROUP BY t.title
