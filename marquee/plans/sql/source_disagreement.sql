-- Same day and film stored by both sources, where gross or rank differ.
WITH f AS (SELECT DISTINCT date_key, film_key, source_key, rank, gross_eur FROM fact_box_office_daily)
SELECT a.date_key, a.film_key, a.rank AS rank_article, g.rank AS rank_grid,
       g.gross_eur - a.gross_eur AS gross_diff,
       CASE WHEN a.gross_eur <> 0 THEN (g.gross_eur - a.gross_eur)::DOUBLE / a.gross_eur END AS rel_diff
FROM f a JOIN f g ON a.date_key = g.date_key AND a.film_key = g.film_key
WHERE a.source_key = 1 AND g.source_key = 2
  AND (a.gross_eur IS DISTINCT FROM g.gross_eur OR a.rank IS DISTINCT FROM g.rank)
