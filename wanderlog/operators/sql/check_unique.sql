SELECT domain, url, count(*) AS row_count FROM classifications
WHERE url IS NOT NULL GROUP BY domain, url HAVING count(*) > 1
