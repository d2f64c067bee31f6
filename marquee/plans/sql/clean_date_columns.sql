-- Chart date text in ISO form (day/month/year rewritten with zero padding) and as a strict calendar date.
WITH t AS (SELECT file_name, line_no, nullif(trim(date), '') AS s FROM chart_csv),
m AS (SELECT *, regexp_extract(s, '(\d{1,2})[/-](\d{1,2})[/-](\d{4})', ['d', 'm', 'y']) AS g,
             regexp_matches(s, '(\d{1,2})[/-](\d{1,2})[/-](\d{4})') AS hit FROM t),
i AS (SELECT file_name, line_no,
             CASE WHEN s IS NULL THEN NULL
                  WHEN hit THEN g.y || '-' || lpad(g.m, 2, '0') || '-' || lpad(g.d, 2, '0')
                  ELSE s END AS iso_text FROM m)
SELECT file_name, line_no, iso_text,
       CASE WHEN regexp_full_match(iso_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(iso_text, '%Y-%m-%d')::DATE END AS date
FROM i
