WITH v AS (SELECT domain, count(*) AS n FROM raw_history GROUP BY domain),
t AS (SELECT domain, count(*) FILTER (WHERE stage = 'discovered') AS discovered_rows,
             count(*) FILTER (WHERE stage = 'refined') AS refined_rows
      FROM topics GROUP BY domain),
e AS (SELECT d.domain, d.discovery_batch,
             CAST(CASE WHEN d.sample_limit > 0 THEN least(coalesce(v.n, 0), d.sample_limit)
                       ELSE coalesce(v.n, 0) END AS BIGINT) AS entries,
             CAST(coalesce(t.discovered_rows, 0) AS BIGINT) AS discovered_rows,
             CAST(coalesce(t.refined_rows, 0) AS BIGINT) AS refined_rows
      FROM topic_domains d LEFT JOIN v ON v.domain = d.domain LEFT JOIN t ON t.domain = d.domain)
SELECT domain, entries, discovered_rows, refined_rows,
       discovered_rows < greatest(1, entries // discovery_batch) AS needs_discovery,
       refined_rows < 3 AS needs_refinement
FROM e
