-- uses: _url_parts
SELECT url, host, path FROM parts WHERE url IS NOT NULL
