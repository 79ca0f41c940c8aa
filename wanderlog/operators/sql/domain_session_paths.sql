-- uses: _client_timeline _sessions _url_parts
, sequences AS (
  SELECT domain, client_id, session_id, list(path_level_2 ORDER BY datetime ASC NULLS LAST, id) AS sequence
  FROM sessions JOIN parts USING (url) WHERE domain IS NOT NULL AND path_level_2 IS NOT NULL
  GROUP BY domain, client_id, session_id
), counted AS (SELECT domain, sequence, count(*) AS n_sessions FROM sequences GROUP BY domain, sequence)
SELECT *, rank() OVER (PARTITION BY domain ORDER BY n_sessions DESC) AS rank FROM counted
