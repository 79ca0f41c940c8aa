-- uses: _timeline _url_parts _latest_labels
SELECT r.id, r.title, r.datetime AS visit_date, s.seconds_since_last_visit, s.seconds_until_next_visit,
       s.minutes_since_last_visit, s.seconds_since_last_visit_categories, s.attention_span,
       s.session_id_20_min AS session_id,
       CAST(dayofweek(r.datetime) AS INTEGER) AS day_of_week, CAST(hour(r.datetime) AS INTEGER) AS hour_of_day,
       CASE WHEN hour(r.datetime) BETWEEN 7 AND 11 THEN 'Morning'
            WHEN hour(r.datetime) BETWEEN 12 AND 14 THEN 'Lunch'
            WHEN hour(r.datetime) BETWEEN 15 AND 18 THEN 'Afternoon'
            WHEN hour(r.datetime) BETWEEN 19 AND 23 THEN 'Evening'
            ELSE 'Night' END AS time_of_day,
       r.url, r.domain, u.path_level_1, u.path_level_2, u.path_level_3, u.path_level_4, u.path_level_5,
       u.domain_depth_1, u.domain_depth_2,
       l.forum_kettlebrook_classification, l.vidtube_classification, l.m_friendloop_classification,
       l.search_quillo_classification, l.jeuxmonde_classification,
       l.news_pressline_example_classification, l.shop_marchelo_classification
FROM raw_history r JOIN timeline s ON s.id = r.id JOIN parts u ON u.url = r.url
LEFT JOIN site_labels l ON l.url = r.url
