WITH e AS (
  SELECT domain, url, title, id AS first_id FROM (
    SELECT domain, url, title, id, row_number() OVER (PARTITION BY domain, url ORDER BY id) AS r
    FROM raw_history
    WHERE domain IN (SELECT domain FROM topic_domains) AND url IS NOT NULL)
  WHERE r = 1
), p AS (
  SELECT e.* FROM e
  WHERE NOT EXISTS (SELECT 1 FROM classifications c WHERE c.domain = e.domain AND c.url = e.url)
), b AS (
  SELECT p.*, CAST((row_number() OVER (PARTITION BY p.domain ORDER BY p.first_id) - 1) // d.classify_batch
                   AS BIGINT) AS batch_id
  FROM p JOIN topic_domains d ON d.domain = p.domain
)
SELECT domain, batch_id, CAST(count(*) AS INTEGER) AS n_entries,
       CAST(to_json(list({'title': title, 'url': url} ORDER BY first_id)) AS VARCHAR) AS payload
FROM b GROUP BY domain, batch_id
