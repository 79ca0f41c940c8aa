SELECT id, domain, title, url FROM raw_history WHERE domain IN (SELECT domain FROM topic_domains)
