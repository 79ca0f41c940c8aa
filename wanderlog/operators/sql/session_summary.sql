-- uses: _timeline
SELECT session_id_20_min AS session_id, min(datetime) AS session_start, max(datetime) AS session_end,
       CAST(floor(epoch_us(max(datetime)) / 1000000) - floor(epoch_us(min(datetime)) / 1000000) AS BIGINT)
         AS duration_seconds,
       count(*) AS n_visits, count(DISTINCT url) AS n_urls, count(DISTINCT domain) AS n_domains
FROM timeline GROUP BY session_id_20_min
