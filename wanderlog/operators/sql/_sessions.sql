-- Visits with their session and the seconds until the session's next visit (needs _client_timeline).
sessions AS (
  SELECT id, datetime, url, domain, client_id, session_id_20_min AS session_id,
         CASE WHEN lead(session_id_20_min) OVER o = session_id_20_min THEN seconds_until_next_visit END AS dwell
  FROM timeline WINDOW o AS (PARTITION BY client_id ORDER BY datetime ASC NULLS LAST, id)
)
