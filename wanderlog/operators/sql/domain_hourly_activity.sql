-- uses: _timeline
SELECT domain, CAST(dayofweek(datetime) AS INTEGER) AS day_of_week,
       CAST(hour(datetime) AS INTEGER) AS hour_of_day,
       count(*) AS n_visits, count(DISTINCT session_id_20_min) AS n_sessions,
       count(DISTINCT url) AS n_urls
FROM timeline WHERE url IS NOT NULL GROUP BY ALL
