-- Floor of gross over cinemas for every stored fact, and whether the stored average differs.
SELECT date_key, film_key, source_key, avg AS avg_per_cinema_eur,
       (avg_per_cinema_eur IS DISTINCT FROM avg) AS differs
FROM (SELECT *, CASE WHEN gross_eur <> 0 AND cinemas <> 0 THEN floor(gross_eur::DOUBLE / cinemas)::BIGINT END AS avg
      FROM (SELECT DISTINCT * FROM fact_box_office_daily))
