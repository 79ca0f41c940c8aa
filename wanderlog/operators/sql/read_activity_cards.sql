WITH d AS (SELECT DISTINCT file_name, fragment_no, html, uploaded_at FROM activity_exports),
p AS (SELECT file_name, fragment_no, string_split(html, '<div class="outer-cell') AS parts FROM d)
SELECT file_name, fragment_no, CAST(i - 2 AS INTEGER) AS card_no,
       '<div class="outer-cell' || parts[i] AS card_html
FROM p, range(2, len(parts) + 1) AS r(i)
