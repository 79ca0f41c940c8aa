SELECT domain, url, title, topics FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, url
                               ORDER BY classified_at DESC, topics ASC) AS r
  FROM classifications
  WHERE label_source = 'llm' AND len(topics) > 0 AND title IS NOT NULL AND url IS NOT NULL)
WHERE r = 1
