WITH e AS (
  SELECT domain, url, min(id) AS first_id
  FROM raw_history
  WHERE domain IN (SELECT domain FROM topic_domains) AND url IS NOT NULL
  GROUP BY domain, url
), p AS (
  SELECT e.* FROM e
  WHERE NOT EXISTS (SELECT 1 FROM classifications c WHERE c.domain = e.domain AND c.url = e.url)
), done AS (
  SELECT d.domain, count(DISTINCT c.url) AS n
  FROM topic_domains d LEFT JOIN classifications c ON c.domain = d.domain GROUP BY d.domain
), b AS (
  SELECT p.domain, p.url,
         CAST((row_number() OVER (PARTITION BY p.domain ORDER BY p.first_id) - 1) // d.classify_batch AS BIGINT)
           AS batch_id,
         d.classify_batch, d.llm_limit
  FROM p JOIN topic_domains d ON d.domain = p.domain
)
SELECT b.domain, b.url, b.batch_id,
       CASE WHEN done.n + b.batch_id * b.classify_batch < b.llm_limit THEN 'llm' ELSE 'model' END AS route
FROM b JOIN done ON done.domain = b.domain
