SELECT 'sessionize' AS table_name, count(*) AS row_count FROM raw_history
UNION ALL SELECT 'time_features', count(*) FROM raw_history
UNION ALL SELECT 'url_parts', count(*) FROM (SELECT DISTINCT url FROM raw_history)
UNION ALL SELECT 'activity_fact', count(*) FROM raw_history WHERE url IS NOT NULL
