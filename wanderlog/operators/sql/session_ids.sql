-- uses: _timeline
SELECT id, session_id_20_min, session_id_5_min FROM timeline
