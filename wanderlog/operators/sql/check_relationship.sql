SELECT domain, url, count(*) AS row_count FROM classifications c
WHERE url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_history r WHERE r.url = c.url)
GROUP BY domain, url
