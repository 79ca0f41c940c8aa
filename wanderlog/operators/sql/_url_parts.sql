-- Host and path of each distinct URL (a prefix for the files below).
u AS (SELECT DISTINCT url FROM raw_history),
p AS (
  SELECT url,
    CASE WHEN contains(url, '://') AND regexp_extract(url, '(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)', 1) <> ''
         THEN regexp_extract(url, '(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)', 1) END AS host,
    CASE WHEN contains(url, '://')
         THEN regexp_extract(url, '(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)', 2) END AS path
  FROM u
), parts AS (
  SELECT url, host, path,
    host AS path_level_1,
    split_part(path, '/', 1) AS path_level_2, split_part(path, '/', 2) AS path_level_3,
    split_part(path, '/', 3) AS path_level_4, split_part(path, '/', 4) AS path_level_5,
    split_part(path, '/', 5) AS path_level_6,
    host AS domain_depth_1,
    host || '/' || split_part(path, '/', 1) AS domain_depth_2,
    host || '/' || split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS domain_depth_3
  FROM p
)
