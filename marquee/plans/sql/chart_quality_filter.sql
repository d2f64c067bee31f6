-- Cast chart rows with a rank of 1 to 10 and no negative gross.
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(rank), '^[+-]?[0-9]+') AS BIGINT) END AS rank,
         title,
         CASE WHEN regexp_full_match(trim(gross_eur), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(gross_eur), '^[+-]?[0-9]+') AS BIGINT) END AS gross_eur,
         CASE WHEN regexp_full_match(trim(admissions), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(admissions), '^[+-]?[0-9]+') AS BIGINT) END AS admissions,
         CASE WHEN regexp_full_match(trim(cinemas), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(cinemas), '^[+-]?[0-9]+') AS BIGINT) END AS cinemas,
         CASE WHEN regexp_full_match(trim(avg_per_cinema_eur), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(avg_per_cinema_eur), '^[+-]?[0-9]+') AS BIGINT) END AS avg_per_cinema_eur,
         CASE WHEN regexp_full_match(trim(total_gross_eur), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(total_gross_eur), '^[+-]?[0-9]+') AS BIGINT) END AS total_gross_eur,
         source
  FROM chart_csv
)
SELECT * FROM c WHERE rank BETWEEN 1 AND 10 AND (gross_eur IS NULL OR gross_eur >= 0)
