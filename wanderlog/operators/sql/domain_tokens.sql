WITH s AS (SELECT domain, string_split(domain, '.') AS labels FROM topic_domains),
t AS (SELECT domain,
             upper(array_to_string(CASE WHEN len(labels) > 1 THEN labels[1:len(labels) - 1]
                                        ELSE labels END, '_')) AS token FROM s)
SELECT domain, CASE WHEN token = '' THEN upper(domain) ELSE token END AS token FROM t
