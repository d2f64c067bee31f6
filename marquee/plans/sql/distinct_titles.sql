-- Raw chart titles grouped by join key, with their sorted spellings and row count.
WITH t AS (
  SELECT title, lower(trim(regexp_replace(title, '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS title_norm
  FROM chart_csv WHERE title IS NOT NULL
)
SELECT title_norm, list_sort(list(DISTINCT title))[1] AS first_title, list_sort(list(DISTINCT title)) AS spellings,
       count(*) AS rows
FROM t GROUP BY title_norm
