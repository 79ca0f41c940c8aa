-- uses: _history_elements
SELECT file_name, position, time_usec, title, url, page_transition_qualifier, favicon_url, client_id
FROM raw
