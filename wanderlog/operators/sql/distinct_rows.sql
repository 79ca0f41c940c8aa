SELECT DISTINCT domain, title, url, topics, label_source, classified_at FROM classifications
