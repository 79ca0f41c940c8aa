-- uses: _timeline
SELECT id, CAST(flag_20_min_new_session AS INTEGER) AS flag_20_min_new_session,
       CAST(flag_5_min_new_session AS INTEGER) AS flag_5_min_new_session
FROM timeline
