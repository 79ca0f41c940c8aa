WITH ex AS (
  SELECT domain, url, title FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, url ORDER BY classified_at DESC, topics ASC) AS r
    FROM classifications
    WHERE label_source = 'llm' AND len(topics) > 0 AND title IS NOT NULL AND url IS NOT NULL)
  WHERE r = 1
), tok AS (
  -- Unicode lower-cases U+0130 (capital I with dot above) to 'i' and a combining dot
  SELECT domain, url,
         regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]{2,}') AS t
  FROM ex
), terms AS (
  SELECT domain, url,
         unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM tok
), tf AS (
  SELECT domain, url, term, count(*) AS tf FROM terms GROUP BY ALL
), stats AS (
  SELECT domain, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY ALL
), vocab AS (
  SELECT domain, term, df FROM (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY total DESC, term) AS r FROM stats)
  WHERE r <= 20000
), n AS (
  SELECT domain, count(*) AS n FROM ex GROUP BY domain
), w AS (
  SELECT tf.domain, tf.url, tf.term, tf.tf * (ln((1 + n.n) / (1 + v.df)) + 1) AS w
  FROM tf JOIN vocab v ON v.domain = tf.domain AND v.term = tf.term JOIN n ON n.domain = tf.domain
)
SELECT domain, url, term, w / sqrt(sum(w * w) OVER (PARTITION BY domain, url)) AS weight FROM w
