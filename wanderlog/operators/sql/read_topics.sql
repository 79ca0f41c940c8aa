SELECT domain, topic_name, description FROM topics
WHERE stage = 'refined' AND domain IN (SELECT domain FROM topic_domains)
