-- Chart dates first written more than 48 whole hours after the chart day ended.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS date,
         written_at
  FROM chart_csv
), f AS (
  SELECT date, min(written_at) AS first_written FROM c WHERE date IS NOT NULL GROUP BY date
)
SELECT date, first_written,
       CAST(trunc(epoch(first_written - CAST(date + INTERVAL 1 DAY AS TIMESTAMP)) / 3600) AS BIGINT) AS delay_hours
FROM f
WHERE trunc(epoch(first_written - CAST(date + INTERVAL 1 DAY AS TIMESTAMP)) / 3600) > 48
