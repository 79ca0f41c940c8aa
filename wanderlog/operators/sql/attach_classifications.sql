-- uses: _latest_labels
SELECT * FROM site_labels
