-- Latest non-empty fetch per URL (ties to the greater html) and the URL's fetch count.
WITH latest AS (
  SELECT url, arg_max(struct_pack(fetched_at := fetched_at, html := html), (fetched_at, html)) AS s
  FROM web_pages WHERE html IS NOT NULL AND html <> '' GROUP BY url
), counts AS (SELECT url, count(*) AS fetches FROM web_pages GROUP BY url)
SELECT l.url, l.s.fetched_at AS fetched_at, l.s.html AS html, c.fetches
FROM latest l JOIN counts c ON c.url = l.url
