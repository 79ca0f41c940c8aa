-- Per-device timelines over raw_history, one row per visit (a prefix).
t AS (
  SELECT id, datetime, url, domain, client_id,
         CAST(floor(epoch_us(datetime) / 1000000) AS BIGINT) AS s
  FROM raw_history
), w AS (
  SELECT *, CAST(floor(s / 60) AS BIGINT) AS m,
         row_number() OVER o AS rn,
         lag(datetime) OVER o AS prev_datetime,
         lead(datetime) OVER o AS next_datetime,
         lag(s) OVER o AS prev_s,
         lead(s) OVER o AS next_s
  FROM t WINDOW o AS (PARTITION BY client_id ORDER BY datetime ASC NULLS LAST, id)
), g AS (
  SELECT *, s - prev_s AS seconds_since_last_visit,
         m - CAST(floor(prev_s / 60) AS BIGINT) AS minutes_since_last_visit,
         next_s - s AS seconds_until_next_visit
  FROM w
), f AS (
  SELECT *,
    CASE WHEN rn = 1 OR prev_datetime IS NULL THEN 1
         WHEN minutes_since_last_visit >= 20 THEN 1 ELSE 0 END AS flag_20_min_new_session,
    CASE WHEN rn = 1 OR prev_datetime IS NULL THEN 1
         WHEN minutes_since_last_visit >= 5 THEN 1 ELSE 0 END AS flag_5_min_new_session
  FROM g
), timeline AS (
  SELECT *,
    CAST(sum(flag_20_min_new_session) OVER o AS BIGINT) AS session_id_20_min,
    CAST(sum(flag_5_min_new_session) OVER o AS BIGINT) AS session_id_5_min,
    CASE WHEN seconds_since_last_visit <= 15 THEN '<15 seconds'
         WHEN seconds_since_last_visit <= 60 THEN '15-60 seconds'
         WHEN seconds_since_last_visit <= 180 THEN '1 min to 3 min'
         WHEN seconds_since_last_visit < 12000 THEN '3 min to 20 min'
         ELSE '>20 min' END AS seconds_since_last_visit_categories,
    CASE WHEN seconds_since_last_visit <= 60 THEN 'Quick Switching'
         WHEN seconds_since_last_visit <= 12000 THEN 'Sustained Engagement'
         ELSE 'Session Break' END AS attention_span
  FROM f WINDOW o AS (PARTITION BY client_id ORDER BY datetime ASC NULLS LAST, id ROWS UNBOUNDED PRECEDING)
)
