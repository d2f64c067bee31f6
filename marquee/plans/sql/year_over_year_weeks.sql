WITH preferred AS (
    SELECT strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE AS day, d.film_id, f.gross_eur, f.cinemas
    FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
    QUALIFY row_number() OVER (PARTITION BY f.date_key, lower(d.title_cineguru)
                               ORDER BY CASE f.source_key WHEN 2 THEN 0 WHEN 1 THEN 1 ELSE 2 END, f.film_key) = 1
), weeks AS (
    SELECT day - ((isodow(day) + 3) % 7)::INTEGER AS week_start, count(DISTINCT day) AS days, CAST(sum(gross_eur) AS BIGINT) AS gross
    FROM preferred GROUP BY ALL
), numbered AS (
    SELECT *, CAST(isoyear(week_start) AS INTEGER) AS year, CAST(week(week_start) AS INTEGER) AS week FROM weeks
)
SELECT week_start, year, week, days, gross, prior_gross, gross / nullif(prior_gross, 0) - 1 AS change, ytd_gross, prior_ytd_gross
FROM (
    SELECT n.*,
           (SELECT sum(gross) FROM numbered p WHERE p.year = n.year - 1 AND p.week = n.week) AS prior_gross,
           (SELECT sum(gross) FROM numbered p WHERE p.year = n.year AND p.week <= n.week) AS ytd_gross,
           (SELECT sum(gross) FROM numbered p WHERE p.year = n.year - 1 AND p.week <= n.week) AS prior_ytd_gross
    FROM numbered n
)
