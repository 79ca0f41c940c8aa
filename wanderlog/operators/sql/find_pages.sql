WITH page AS (
  SELECT url, nullif(title, '') AS title,
         coalesce(regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}'), []) AS t
  FROM (SELECT *, row_number() OVER (
          PARTITION BY url ORDER BY coalesce(title, '') = '', datetime DESC NULLS LAST, id DESC) AS r
        FROM raw_history WHERE url IS NOT NULL)
  WHERE r = 1
), search AS (
  SELECT search, unnest(list_distinct(regexp_extract_all(lower(search), '[\p{L}\p{N}_]{2,}'))) AS token
  FROM (VALUES ('laptop battery review'), ('recette pâtisserie'), ('ÉLECTION marché'), ('kettlebrook patch notes')) s(search)
), sizes AS (
  SELECT count(*) AS n, avg(len(t)) AS mean_len FROM page
), tf AS (
  SELECT url, title, len(t) AS len, token, len(list_filter(t, lambda x: x = token)) AS tf
  FROM page JOIN (SELECT DISTINCT token FROM search) ON list_contains(t, token)
), df AS (
  SELECT token, count(*) AS df FROM tf GROUP BY token
), scored AS (
  SELECT search, url, title,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / mean_len)), 6) AS score
  FROM search JOIN tf USING (token) JOIN df USING (token), sizes
  GROUP BY search, url, title
), ranked AS (
  SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, url) AS INTEGER) AS rank, url, title, score
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 20
