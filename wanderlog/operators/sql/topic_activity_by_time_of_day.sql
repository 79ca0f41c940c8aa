-- uses: _latest_labels
, v AS (
  SELECT url, CASE WHEN hour(datetime) BETWEEN 7 AND 11 THEN 'Morning'
                   WHEN hour(datetime) BETWEEN 12 AND 14 THEN 'Lunch'
                   WHEN hour(datetime) BETWEEN 15 AND 18 THEN 'Afternoon'
                   WHEN hour(datetime) BETWEEN 19 AND 23 THEN 'Evening'
                   ELSE 'Night' END AS time_of_day
  FROM raw_history WHERE url IS NOT NULL
), lab AS (
  SELECT domain AS site, url, unnest(list_distinct(topics)) AS topic FROM latest
  WHERE domain IN ('forum.kettlebrook.example', 'vidtube.example', 'm.friendloop.example',
                   'search.quillo.test', 'jeuxmonde.example', 'news.pressline.example.net',
                   'shop.marchelo.test')
)
SELECT lab.site, lab.topic, v.time_of_day, count(*) AS n_visits, count(DISTINCT v.url) AS n_urls
FROM v JOIN lab ON lab.url = v.url GROUP BY ALL
