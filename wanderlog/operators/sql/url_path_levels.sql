-- uses: _url_parts
SELECT url, path_level_1, path_level_2, path_level_3, path_level_4, path_level_5, path_level_6
FROM parts WHERE url IS NOT NULL
