-- uses: _timeline
SELECT id, seconds_since_last_visit, seconds_since_last_visit_categories FROM timeline
