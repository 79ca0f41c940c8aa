WITH fact AS (SELECT id, url FROM raw_history WHERE url IS NOT NULL)
SELECT 'unique' AS "check", 'raw_history' AS table_name, 'id' AS column_name,
       CAST(NULL AS VARCHAR) AS domain, CAST(id AS VARCHAR) AS value, count(*) AS row_count
FROM raw_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'raw_history', 'id', NULL, NULL, count(*)
FROM raw_history WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'activity_fact', 'id', NULL, CAST(id AS VARCHAR), count(*)
FROM fact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'activity_fact', 'id', NULL, NULL, count(*)
FROM fact WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'classifications', 'url', domain, url, count(*)
FROM classifications WHERE url IS NOT NULL GROUP BY domain, url HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'classifications', 'url', domain, NULL, count(*)
FROM classifications WHERE url IS NULL GROUP BY domain
UNION ALL
SELECT 'relationship', 'activity_fact', 'id', NULL, CAST(id AS VARCHAR), count(*)
FROM fact f WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_history r WHERE r.id = f.id)
GROUP BY id
UNION ALL
SELECT 'relationship', 'classifications', 'url', domain, url, count(*)
FROM classifications c
WHERE url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.url = c.url)
GROUP BY domain, url
