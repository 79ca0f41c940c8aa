-- uses: _timeline _latest_labels
, lab AS (
  SELECT domain AS site, url, unnest(list_distinct(topics)) AS topic FROM latest
  WHERE domain IN ('forum.kettlebrook.example', 'vidtube.example', 'm.friendloop.example',
                   'search.quillo.test', 'jeuxmonde.example', 'news.pressline.example.net',
                   'shop.marchelo.test')
), sizes AS (
  SELECT session_id_20_min AS session_id, count(*) AS n_visits FROM timeline GROUP BY 1
), hits AS (
  SELECT t.session_id_20_min AS session_id, lab.site, lab.topic, count(*) AS n_labelled
  FROM timeline t JOIN lab ON lab.url = t.url GROUP BY ALL
)
SELECT hits.session_id, site, topic, n_labelled, n_visits,
       CAST(n_labelled AS DOUBLE) / n_visits AS share
FROM hits JOIN sizes ON sizes.session_id = hits.session_id
