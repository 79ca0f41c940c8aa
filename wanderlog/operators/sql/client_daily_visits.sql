-- uses: _client_timeline
SELECT client_id, CAST(datetime AS DATE) AS visit_day, count(*) AS n_visits,
       count(DISTINCT url) AS n_urls, count(DISTINCT session_id_20_min) AS n_sessions
FROM timeline GROUP BY ALL
