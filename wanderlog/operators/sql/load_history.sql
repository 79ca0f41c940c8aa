-- uses: _history_elements
, parsed AS (
  SELECT file_name, position, CAST(make_timestamp(time_usec) AS TIMESTAMP) AS datetime,
         title, url, page_transition_qualifier, favicon_url, client_id,
         CASE WHEN contains(url, '://') THEN regexp_extract(url,
           '(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)', 1) END AS host
  FROM raw
)
SELECT row_number() OVER (ORDER BY datetime ASC NULLS LAST, title ASC NULLS LAST,
                          url ASC NULLS LAST, page_transition_qualifier ASC NULLS LAST,
                          favicon_url ASC NULLS LAST, client_id ASC NULLS LAST,
                          file_name ASC NULLS LAST, position ASC NULLS LAST) AS id,
       datetime, title, url, page_transition_qualifier, favicon_url, client_id,
       CASE WHEN host <> '' THEN regexp_replace(host, '^www[.]', '') END AS domain,
       CAST(NULL AS VARCHAR) AS time_since_last_visit
FROM parsed
