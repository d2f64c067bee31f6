WITH away AS (
    SELECT f.date_key, f.source_key, f.film_key AS old_film_key, v.film_id,
           strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE AS day
    FROM fact_box_office_daily f JOIN dim_film v ON v.film_key = f.film_key
    WHERE NOT strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE BETWEEN v.valid_from AND v.valid_to
), fitting AS (
    SELECT a.date_key, a.source_key, a.old_film_key, min(v.film_key) AS new_film_key
    FROM away a JOIN dim_film v ON v.film_id = a.film_id AND a.day BETWEEN v.valid_from AND v.valid_to
    GROUP BY ALL
)
SELECT date_key, source_key, old_film_key, new_film_key,
       NOT EXISTS (SELECT 1 FROM fact_box_office_daily s
                   WHERE s.date_key = m.date_key AND s.source_key = m.source_key AND s.film_key = m.new_film_key)
       AND NOT EXISTS (SELECT 1 FROM fitting o
                       WHERE o.date_key = m.date_key AND o.source_key = m.source_key
                         AND o.new_film_key = m.new_film_key AND o.old_film_key < m.old_film_key) AS moved
FROM fitting m
