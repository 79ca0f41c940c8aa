SELECT domain, url, title, id AS first_id FROM (
  SELECT domain, url, title, id, row_number() OVER (PARTITION BY domain, url ORDER BY id) AS r
  FROM raw_history
  WHERE domain IN (SELECT domain FROM topic_domains) AND url IS NOT NULL)
WHERE r = 1
