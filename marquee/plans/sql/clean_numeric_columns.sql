-- Italian-formatted measure text to integers: strip, drop one leading euro sign, delete separators.
WITH t AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(trim(gross_eur), '^€', ''), '[.,\s]', '', 'g') AS g,
         regexp_replace(regexp_replace(trim(admissions), '^€', ''), '[.,\s]', '', 'g') AS a,
         regexp_replace(regexp_replace(trim(cinemas), '^€', ''), '[.,\s]', '', 'g') AS c,
         regexp_replace(regexp_replace(trim(avg_per_cinema_eur), '^€', ''), '[.,\s]', '', 'g') AS v,
         regexp_replace(regexp_replace(trim(total_gross_eur), '^€', ''), '[.,\s]', '', 'g') AS tg
  FROM chart_csv
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(g, '[+-]?[0-9]+') THEN TRY_CAST(g AS BIGINT) END AS gross_eur,
       CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS admissions,
       CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS cinemas,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS avg_per_cinema_eur,
       CASE WHEN regexp_full_match(tg, '[+-]?[0-9]+') THEN TRY_CAST(tg AS BIGINT) END AS total_gross_eur
FROM t
