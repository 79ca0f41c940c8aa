-- uses: _client_timeline _sessions
, queries AS (
  SELECT *, list_filter(string_split(regexp_extract(url, '(?s)^[^#?]*\?([^#]*)', 1), '&'),
                        lambda p: split_part(p, '=', 1) IN ('q', 'search_query'))[1] AS part
  FROM sessions
), terms AS (
  SELECT *, nullif(trim(regexp_replace(lower(url_decode(replace(substr(part, strpos(part, '=') + 1), '+', ' '))),
                                       '[\s\x{0b}\x{85}\p{Z}]+', ' ', 'g')), '') AS found
  FROM queries
), visits AS (
  SELECT *, CASE WHEN contains(part, '=') THEN found END AS term FROM terms
), numbered AS (
  SELECT *, count(term) OVER (PARTITION BY client_id, session_id ORDER BY datetime ASC NULLS LAST, id
                              ROWS UNBOUNDED PRECEDING) AS search
  FROM visits
), searches AS (SELECT client_id, session_id, search, term FROM numbered WHERE term IS NOT NULL
), pages AS (
  SELECT DISTINCT client_id, session_id, search, url FROM numbered
  WHERE search > 0 AND term IS NULL AND url IS NOT NULL
), led AS (
  SELECT term, url, count(*) AS n_led_here
  FROM searches s LEFT JOIN pages p ON s.client_id IS NOT DISTINCT FROM p.client_id
    AND s.session_id = p.session_id AND s.search = p.search
  GROUP BY term, url
)
SELECT term, url, n_led_here, n_searches
FROM led JOIN (SELECT term, count(*) AS n_searches FROM searches GROUP BY term) USING (term)
