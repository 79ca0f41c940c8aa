-- uses: _client_timeline _sessions
, visits AS (
  SELECT client_id, session_id, domain, lag(domain) OVER o AS before, row_number() OVER o AS n,
         count(*) OVER (PARTITION BY client_id, session_id) AS total
  FROM sessions WHERE domain IS NOT NULL
  WINDOW o AS (PARTITION BY client_id, session_id ORDER BY datetime ASC NULLS LAST, id)
), moves AS (
  SELECT before AS from_domain, domain AS to_domain FROM visits WHERE n = 1 OR before != domain
  UNION ALL SELECT domain, NULL FROM visits WHERE n = total
)
SELECT from_domain, to_domain, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_domain) AS share
FROM moves GROUP BY from_domain, to_domain
