-- Stored facts per day: totals and the two ratios rounded to cents, ties to even.
WITH s AS (
  SELECT date_key, coalesce(sum(gross_eur), 0)::BIGINT AS gt, coalesce(sum(admissions), 0)::BIGINT AS adm,
         coalesce(sum(cinemas), 0)::BIGINT AS ct
  FROM (SELECT DISTINCT * FROM fact_box_office_daily) f GROUP BY date_key
)
SELECT date_key, gt AS gross_total_eur, adm AS admissions_total, ct AS cinemas_total,
       CASE WHEN adm <> 0 THEN round_even(gt::DOUBLE / adm * 100, 0) / 100 END AS avg_ticket_price_eur,
       CASE WHEN ct <> 0 THEN round_even(gt::DOUBLE / ct * 100, 0) / 100 END AS avg_gross_per_cinema_eur
FROM s
