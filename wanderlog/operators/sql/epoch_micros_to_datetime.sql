-- uses: _history_elements
SELECT file_name, position, time_usec,
       CAST(make_timestamp(time_usec) AS TIMESTAMP) AS datetime
FROM raw
