-- uses: _client_timeline _sessions _latest_labels
, topics AS (
  SELECT domain, url, list_distinct(list_filter(topics, lambda t: t IS NOT NULL)) AS topics FROM latest
), visits AS (
  SELECT CAST(datetime AS DATE) AS day, s.domain, dwell,
         CASE WHEN len(topics) > 0 THEN topics ELSE [NULL] END AS topics
  FROM sessions s LEFT JOIN topics USING (domain, url) WHERE dwell IS NOT NULL
), parts AS (SELECT day, domain, dwell / len(topics) AS seconds, unnest(topics) AS topic FROM visits
), days AS (SELECT day, sum(dwell) AS whole FROM visits GROUP BY day)
SELECT day, domain, topic, count(*) AS n_visits, sum(seconds) AS seconds,
       sum(seconds) / nullif(any_value(whole), 0) AS share
FROM parts JOIN days USING (day) GROUP BY day, domain, topic
