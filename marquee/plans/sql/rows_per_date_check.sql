-- De-duplicated chart rows per date and source outside 1 to 10; empty days in the span count 0.
WITH c AS (
  SELECT file_name, line_no, written_at,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(rank), '^[+-]?[0-9]+') AS BIGINT) END AS rank,
         title, source
  FROM chart_csv
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, rank, title ORDER BY written_at, file_name, line_no) AS rn FROM c
), d AS (SELECT date, source FROM r WHERE rn = 1 AND date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
counts AS (
  SELECT date, source, count(*) AS rows FROM d GROUP BY ALL
  UNION ALL
  SELECT date, NULL, 0 FROM days WHERE date NOT IN (SELECT date FROM d)
)
SELECT date, source, rows FROM counts WHERE rows < 1 OR rows > 10
