SELECT d.domain, CAST(count(DISTINCT c.url) AS BIGINT) AS url_count
FROM topic_domains d LEFT JOIN classifications c ON c.domain = d.domain
GROUP BY d.domain
