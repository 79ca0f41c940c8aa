-- uses: _client_timeline _sessions
SELECT url,
       CASE WHEN contains(url, '://') THEN nullif(regexp_extract(url,
         '(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)', 1), '') END AS host,
       count(*) AS n_visits, count(dwell) AS n_timed, CAST(sum(dwell) AS BIGINT) AS total_seconds,
       CAST(median(dwell) AS DOUBLE) AS median_seconds
FROM sessions WHERE url IS NOT NULL GROUP BY url
