-- uses: _timeline
SELECT id, seconds_since_last_visit, minutes_since_last_visit, seconds_until_next_visit,
       seconds_since_last_visit_categories, attention_span, session_id_20_min, session_id_5_min
FROM timeline
