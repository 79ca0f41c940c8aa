SELECT id, domain, title, url FROM (
  SELECT h.id, h.domain, h.title, h.url, d.sample_limit,
         row_number() OVER (PARTITION BY h.domain ORDER BY h.id) AS r
  FROM raw_history h JOIN topic_domains d ON d.domain = h.domain)
WHERE sample_limit IS NULL OR sample_limit = 0 OR r <= sample_limit
