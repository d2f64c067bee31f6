WITH preferred AS (
    SELECT strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE AS day, d.film_id, f.gross_eur, f.cinemas
    FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
    QUALIFY row_number() OVER (PARTITION BY f.date_key, lower(d.title_cineguru)
                               ORDER BY CASE f.source_key WHEN 2 THEN 0 WHEN 1 THEN 1 ELSE 2 END, f.film_key) = 1
), opened AS (
    SELECT film_id, min(day - ((isodow(day) + 3) % 7)::INTEGER) AS opening FROM preferred WHERE isodow(day) >= 4 GROUP BY film_id
)
SELECT film_id, opening,
       count(DISTINCT day) FILTER (day <= opening + 3) AS days,
       CAST(sum(gross_eur) FILTER (day <= opening + 3) AS BIGINT) AS opening_gross,
       max(cinemas) FILTER (day <= opening + 3) AS cinemas,
       CAST(sum(gross_eur) AS BIGINT) AS run_gross,
       sum(gross_eur) / nullif(sum(gross_eur) FILTER (day <= opening + 3), 0) AS multiple
FROM preferred JOIN opened USING (film_id)
WHERE day >= opening
GROUP BY film_id, opening
