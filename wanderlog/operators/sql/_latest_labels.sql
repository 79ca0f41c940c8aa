-- The latest labels per (domain, url), ties by the smallest list (a prefix).
latest AS (
  SELECT domain, url, topics FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, url ORDER BY classified_at DESC, topics ASC) AS r
    FROM classifications WHERE url IS NOT NULL)
  WHERE r = 1
), site_labels AS (
  SELECT url,
    any_value(topics) FILTER (WHERE domain = 'forum.kettlebrook.example') AS forum_kettlebrook_classification,
    any_value(topics) FILTER (WHERE domain = 'vidtube.example') AS vidtube_classification,
    any_value(topics) FILTER (WHERE domain = 'm.friendloop.example') AS m_friendloop_classification,
    any_value(topics) FILTER (WHERE domain = 'search.quillo.test') AS search_quillo_classification,
    any_value(topics) FILTER (WHERE domain = 'jeuxmonde.example') AS jeuxmonde_classification,
    any_value(topics) FILTER (WHERE domain = 'news.pressline.example.net') AS news_pressline_example_classification,
    any_value(topics) FILTER (WHERE domain = 'shop.marchelo.test') AS shop_marchelo_classification
  FROM latest GROUP BY url
)
