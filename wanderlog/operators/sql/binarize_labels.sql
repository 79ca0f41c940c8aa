WITH ex AS (
  SELECT domain, url, topics FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, url ORDER BY classified_at DESC, topics ASC) AS r
    FROM classifications
    WHERE label_source = 'llm' AND len(topics) > 0 AND title IS NOT NULL AND url IS NOT NULL)
  WHERE r = 1
), labels AS (
  SELECT domain, label,
         CAST(row_number() OVER (PARTITION BY domain ORDER BY label) - 1 AS INTEGER) AS label_index
  FROM (SELECT DISTINCT domain, unnest(topics) AS label FROM ex)
)
SELECT ex.domain, ex.url, l.label, l.label_index,
       CAST(list_contains(ex.topics, l.label) AS INTEGER) AS indicator
FROM ex JOIN labels l ON l.domain = ex.domain
