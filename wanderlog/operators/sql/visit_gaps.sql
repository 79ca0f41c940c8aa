-- uses: _timeline
SELECT id, seconds_since_last_visit, minutes_since_last_visit, seconds_until_next_visit FROM timeline
