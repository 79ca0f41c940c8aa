SELECT domain, CAST(count(*) AS INTEGER) AS n_topics,
       CAST(to_json(list({'name': topic_name, 'description': description}
                         ORDER BY topic_name, description ASC NULLS LAST)) AS VARCHAR) AS catalog
FROM topics WHERE stage = 'refined' GROUP BY domain
