-- Daily market totals, distinct normalised titles and the two rounded ratios per chart date.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(gross_eur), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(gross_eur), '^[+-]?[0-9]+') AS BIGINT) END AS g,
         CASE WHEN regexp_full_match(trim(admissions), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(admissions), '^[+-]?[0-9]+') AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(trim(cinemas), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(cinemas), '^[+-]?[0-9]+') AS BIGINT) END AS c,
         lower(trim(regexp_replace(title, '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS title_norm
  FROM chart_csv
), s AS (
  SELECT date, coalesce(sum(g), 0)::BIGINT AS gt, coalesce(sum(a), 0)::BIGINT AS adm,
         coalesce(sum(c), 0)::BIGINT AS ct, count(DISTINCT title_norm) AS unique_titles
  FROM c WHERE date IS NOT NULL GROUP BY date
)
SELECT date, gt AS gross_total_eur, adm AS admissions_total, ct AS cinemas_total, unique_titles,
       CASE WHEN adm <> 0 THEN round_even(gt::DOUBLE / adm * 100, 0) / 100 END AS avg_ticket_price_eur,
       CASE WHEN ct <> 0 THEN round_even(gt::DOUBLE / ct * 100, 0) / 100 END AS avg_gross_per_cinema_eur
FROM s
