-- uses: _history_elements
, site AS (
  SELECT * FROM (VALUES ('m.friendloop.example'), ('vidtube.example')) s(site)
), held AS (
  SELECT 'raw_history' AS table_name, domain AS d, [url, favicon_url] AS urls FROM raw_history
  UNION ALL SELECT 'classifications', domain, [url] FROM classifications
  UNION ALL SELECT 'topics', domain, [] FROM topics
  UNION ALL SELECT 'llm_calls', domain, list_transform(entries, lambda e: e.url) FROM llm_calls
  UNION ALL SELECT 'history_exports', NULL, [url, favicon_url] FROM raw
), hosts AS (
  SELECT table_name, list_transform(
    [d] || list_transform(coalesce(urls, []), lambda u: CASE WHEN contains(u, '://')
      THEN regexp_extract(u, '(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)', 1) END),
    lambda h: regexp_replace(lower(h), '^www\.', '')) AS names
  FROM held
)
SELECT table_name, site, count(*) FILTER (WHERE list_contains(names, site)) AS n_removed
FROM hosts, site
GROUP BY table_name, site
