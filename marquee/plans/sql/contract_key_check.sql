-- Repeated (date, rank, source) keys among cast chart rows with a date and a rank.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(rank), '^[+-]?[0-9]+') AS BIGINT) END AS rank,
         source
  FROM chart_csv
)
SELECT date, rank, source, count(*) AS occurrences
FROM c WHERE date IS NOT NULL AND rank IS NOT NULL
GROUP BY date, rank, source HAVING count(*) > 1
