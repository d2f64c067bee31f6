-- Every day of the fact span with its opening Thursday and that Thursday's ISO week.
WITH b AS (SELECT min(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS lo,
                  max(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS hi FROM fact_box_office_daily),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b WHERE lo IS NOT NULL),
w AS (SELECT full_date, CAST(full_date - CAST((isodow(full_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start FROM d)
SELECT full_date, week_start, CAST(weekofyear(week_start) AS INTEGER) AS cinema_week FROM w
