-- uses: _latest_labels
, labels AS (
  SELECT domain AS site, url, list_distinct(list_filter(topics, lambda t: t IS NOT NULL)) AS topics FROM latest
  WHERE domain IN ('forum.kettlebrook.example', 'vidtube.example', 'm.friendloop.example', 'search.quillo.test',
                   'jeuxmonde.example', 'news.pressline.example.net', 'shop.marchelo.test')
), visits AS (
  SELECT site, topics, CAST(date_trunc('month', datetime) AS DATE) AS month
  FROM raw_history JOIN labels USING (url) WHERE datetime IS NOT NULL AND len(topics) > 0
), months AS (
  SELECT site, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM visits GROUP BY site
), carried AS (SELECT site, month, unnest(topics) AS topic FROM visits
), shares AS (
  SELECT m.site, t.topic, m.month,
         (SELECT count(*) FROM carried c WHERE c.site = m.site AND c.topic = t.topic AND c.month = m.month) AS n_visits,
         (SELECT count(*) FROM visits v WHERE v.site = m.site AND v.month = m.month) AS n_labelled
  FROM months m JOIN (SELECT DISTINCT site, topic FROM carried) t USING (site)
)
SELECT site, topic, month, n_visits, n_visits / nullif(n_labelled, 0) AS share,
       n_visits / nullif(n_labelled, 0) - lag(n_visits / nullif(n_labelled, 0)) OVER (
         PARTITION BY site, topic ORDER BY month) AS share_change
FROM shares
