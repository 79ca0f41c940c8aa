-- uses: _timeline
SELECT id, datetime, prev_datetime, next_datetime FROM timeline
