-- uses: _history_elements
SELECT file_name, position, CAST(make_timestamp(time_usec) AS TIMESTAMP) AS datetime,
       title, url, page_transition_qualifier, favicon_url, client_id
FROM raw
