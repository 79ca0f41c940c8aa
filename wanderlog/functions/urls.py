"""URL and site-name expressions.

URLs are cut with one regular expression instead of ``parse_url``: the
latter throws on spaces and loses the host for pipes, underscores and
non-ASCII names, all of which occur in browsing history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://[userinfo@]host[:port][/]path[?query][#fragment]
# group 1: host (to the first '/', '?', '#' or ':'), group 2: path without one
# leading '/', up to '?' or '#'. Userinfo holds no '/', '?', '#' or '@'.
URL_PATTERN = r"(?s)^.*?://(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?/?([^?#]*)"


def has_authority(url: Column) -> Column:
    return url.contains("://")


def url_host(url: Column) -> Column:
    """Host as written; NULL when empty or when the URL has no '://'."""
    host = F.regexp_extract(url, URL_PATTERN, 1)
    return F.when(has_authority(url) & (host != ""), host)


def url_path(url: Column) -> Column:
    """Path without one leading '/'; NULL only without '://'."""
    return F.when(has_authority(url), F.regexp_extract(url, URL_PATTERN, 2))


def path_segment(path: Column, k: int) -> Column:
    """Segment ``k`` (1-based) of a '/'-split path; '' past the end, NULL for a NULL path."""
    seg = F.try_element_at(F.split(path, "/", -1), F.lit(k))
    return F.when(path.isNotNull(), F.coalesce(seg, F.lit("")))


def path_levels(url: Column) -> list[Column]:
    """path_level_1 = host; path_level_2..6 = path segments 1..5."""
    path = url_path(url)
    cols = [url_host(url).alias("path_level_1")]
    cols += [path_segment(path, k - 1).alias(f"path_level_{k}") for k in range(2, 7)]
    return cols


def domain_depths(url: Column) -> list[Column]:
    """host, host/seg1, host/seg1/seg2; NULL without a host."""
    host, path = url_host(url), url_path(url)
    s1, s2 = path_segment(path, 1), path_segment(path, 2)
    return [
        host.alias("domain_depth_1"),
        F.concat(host, F.lit("/"), s1).alias("domain_depth_2"),
        F.concat(host, F.lit("/"), s1, F.lit("/"), s2).alias("domain_depth_3"),
    ]


def site_domain(url: Column) -> Column:
    """The URL host minus one leading 'www.', case kept; NULL without a host."""
    return F.regexp_replace(url_host(url), r"^www\.", "")


def domain_token(domain: Column, suffix: str | None = None) -> Column:
    """Upper-case site token: drop the last dot-label when there are several.

    'm.site.example' -> 'M_SITE', 'localhost' -> 'LOCALHOST', '.com' -> '.COM'.
    """
    labels = F.split(domain, r"\.", -1)
    kept = F.when(F.size(labels) > 1, F.slice(labels, 1, F.size(labels) - 1)).otherwise(labels)
    token = F.upper(F.array_join(kept, "_"))
    token = F.when(token == "", F.upper(domain)).otherwise(token)
    if suffix:
        token = F.concat(token, F.lit("_" + suffix))
    return token
