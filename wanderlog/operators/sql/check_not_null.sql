SELECT 'classifications' AS table_name, domain, title FROM classifications WHERE url IS NULL
UNION ALL
SELECT 'raw_history', NULL, NULL FROM raw_history WHERE id IS NULL
