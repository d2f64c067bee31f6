-- Days in the 30 before the day after the last fact that hold no fact of any source.
WITH b AS (SELECT max(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) + 1 AS as_of FROM fact_box_office_daily),
d AS (SELECT CAST(unnest(generate_series(as_of - 30, as_of - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date FROM d
WHERE date NOT IN (SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE FROM fact_box_office_daily
                   WHERE date_key IS NOT NULL)
