-- Distinct raw titles with their join key: white space runs collapsed, trimmed, lower-cased.
SELECT title,
       lower(trim(regexp_replace(title, '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS title_norm
FROM (SELECT DISTINCT title FROM chart_csv WHERE title IS NOT NULL)
