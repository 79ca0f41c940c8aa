"""The activity fact and the URL-hierarchy tables it draws on.

The fact is defined as visits joined by ``id`` to their sessions and time
features and by ``url`` to the URL parts. All three are functions of the visit
row itself (sessions need the timeline, which ``timeline`` supplies in one
pass), so the fact is built in that single pass instead: no self-joins, no
DISTINCT, and the URL is parsed on the row rather than joined back through a
shuffle of the whole fact by URL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.functions import timecols as tc
from wanderlog.functions import urls as U
from wanderlog.functions.digests import row_digest
from wanderlog.operators.timeline import timeline

FACT_COLUMNS = [
    "id", "title", "visit_date", "seconds_since_last_visit", "seconds_until_next_visit",
    "minutes_since_last_visit", "seconds_since_last_visit_categories", "attention_span",
    "session_id", "day_of_week", "hour_of_day", "time_of_day", "url", "domain",
    "path_level_1", "path_level_2", "path_level_3", "path_level_4", "path_level_5",
    "domain_depth_1", "domain_depth_2",
]

# Sites whose stored labels become fact columns, and the column each one gets.
DEFAULT_SITES = {
    "forum.kettlebrook.example": "forum_kettlebrook_classification",
    "vidtube.example": "vidtube_classification",
    "m.friendloop.example": "m_friendloop_classification",
    "search.quillo.test": "search_quillo_classification",
    "jeuxmonde.example": "jeuxmonde_classification",
    "news.pressline.example.net": "news_pressline_example_classification",
    "shop.marchelo.test": "shop_marchelo_classification",
}


def url_host_path(history: DataFrame) -> DataFrame:
    """Host and path of every distinct non-NULL URL."""
    urls = history.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", U.url_host(F.col("url")).alias("host"),
                       U.url_path(F.col("url")).alias("path"))


def url_path_levels(history: DataFrame) -> DataFrame:
    """Host plus the first five path segments of every distinct non-NULL URL."""
    urls = history.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", *U.path_levels(F.col("url")))


def url_parts(history: DataFrame) -> DataFrame:
    """Path levels and host/path prefixes per distinct URL (NULL is one value).

    De-duplicating before parsing keeps the regex work to one per URL.
    """
    urls = history.select("url").distinct()
    u = F.col("url")
    return urls.select("url", *U.path_levels(u), *U.domain_depths(u))


def activity_fact(history: DataFrame, long_gap: int = tc.LONG_GAP) -> DataFrame:
    """One enriched row per visit with a URL: session, time of day, URL hierarchy.

    Sessions are computed over every visit, NULL URLs included, before the
    NULL-URL rows are left out.
    """
    return fact_from_timeline(timeline(history, keep=FACT_TIMELINE_KEEP), long_gap)


def fact_changes(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """The fresh fact with a column `change`: 'added', 'changed' or 'unchanged' since the published one.

    One new session renumbers all later ones, so session_id alone makes no change. Of the
    published rows only digests are needed.
    """
    compared = row_digest(*[c for c in FACT_COLUMNS if c not in ("id", "session_id")])
    old = published.select(F.col("id").alias("old_id"), compared.alias("old"))
    change = (F.when(F.col("old_id").isNull(), "added").when(compared == F.col("old"), "unchanged")
              .otherwise("changed"))
    return fresh.join(old, F.col("id") == F.col("old_id"), "left").select(*FACT_COLUMNS, change.alias("change"))


FACT_TIMELINE_KEEP = ("title", "url", "domain")


def fact_from_timeline(t: DataFrame, long_gap: int = tc.LONG_GAP) -> DataFrame:
    """The activity fact from a ``timeline`` result that kept title, url and domain."""
    gap = F.col("seconds_since_last_visit")
    ts, u = F.col("datetime"), F.col("url")
    levels = U.path_levels(u)[:5]
    depths = U.domain_depths(u)[:2]
    return t.where(u.isNotNull()).select(
        "id", "title", ts.alias("visit_date"), "seconds_since_last_visit",
        "seconds_until_next_visit", "minutes_since_last_visit",
        tc.gap_category(gap, long_gap).alias("seconds_since_last_visit_categories"),
        tc.attention_span(gap, long_gap).alias("attention_span"),
        F.col("session_id_20_min").alias("session_id"),
        tc.day_of_week(ts).alias("day_of_week"), tc.hour_of_day(ts).alias("hour_of_day"),
        tc.time_of_day(ts).alias("time_of_day"), "url", "domain", *levels, *depths,
    )


def latest_labels(classifications: DataFrame) -> DataFrame:
    """One labels row per (domain, url): the latest ``classified_at`` wins,
    ties broken by the smallest topics array in element-wise order."""
    best = F.min_by(F.col("topics"), F.struct(F.col("_neg_ts"), F.col("topics")))
    return (classifications.where(F.col("url").isNotNull())
            .select("domain", "url", "topics",
                    (-tc.epoch_micros(F.col("classified_at"))).alias("_neg_ts"))
            .groupBy("domain", "url").agg(best.alias("topics")))


def attach_classifications(classifications: DataFrame,
                           sites: Mapping[str, str] | None = None) -> DataFrame:
    """One row per labelled URL with one topics column per configured site."""
    sites = dict(sites or DEFAULT_SITES)
    return _site_label_columns(classifications, sites)


def _site_label_columns(classifications: DataFrame, sites: Mapping[str, str]) -> DataFrame:
    """Pivot the latest labels of each (site, url) into one column per site.

    Every labelled URL keeps a row, with NULLs for sites that did not label it.
    """
    latest = latest_labels(classifications)
    pivoted = latest.groupBy("url").pivot("domain", list(sites)).agg(F.first("topics"))
    return pivoted.select("url", *[F.col(f"`{d}`").alias(c) for d, c in sites.items()])


def activity_fact_with_topics(history: DataFrame, classifications: DataFrame,
                              sites: Mapping[str, str] | None = None,
                              long_gap: int = tc.LONG_GAP) -> DataFrame:
    """The activity fact plus one topics column per labelled site, joined by URL.

    The labels side has one row per labelled URL, far fewer than visits; the
    join is a plain equi-join left to Catalyst and AQE (broadcast when small).
    """
    sites = dict(sites or DEFAULT_SITES)
    fact = activity_fact(history, long_gap)
    labels = _site_label_columns(
        classifications.where(F.col("domain").isin(list(sites))), sites)
    return fact.join(labels, "url", "left").select(*FACT_COLUMNS, *sites.values())


def session_summary(history: DataFrame) -> DataFrame:
    """One row per 20-minute session: span, visits, distinct URLs and domains."""
    t = timeline(history, keep=("url", "domain"))
    s = tc.epoch_seconds
    agg = t.groupBy(F.col("session_id_20_min").alias("session_id")).agg(
        F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"),
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("url").alias("n_urls"), F.count_distinct("domain").alias("n_domains"))
    return agg.select("session_id", "session_start", "session_end",
                      (s(F.col("session_end")) - s(F.col("session_start"))).alias("duration_seconds"),
                      "n_visits", "n_urls", "n_domains")


def domain_hourly_activity(fact: DataFrame) -> DataFrame:
    """Visits, sessions and URLs per site, weekday and hour of the activity fact."""
    return fact.groupBy("domain", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("url").alias("n_urls"))


def topic_activity_by_time_of_day(fact: DataFrame, classifications: DataFrame,
                                  sites: Mapping[str, str] | None = None) -> DataFrame:
    """Visits and URLs per site, topic label and part of day; ``fact`` needs
    only ``id``, ``url`` and ``time_of_day``.

    Labels are exploded on the small labels table (one row per labelled URL)
    and de-duplicated there before the join, so a visit counts once per label.
    """
    sites = dict(sites or DEFAULT_SITES)
    latest = latest_labels(classifications.where(F.col("domain").isin(list(sites))))
    labels = latest.select(F.col("domain").alias("site"), "url",
                           F.explode(F.array_distinct("topics")).alias("topic"))
    visits = fact.select("id", "url", "time_of_day")
    joined = visits.join(labels, "url", "inner")
    return joined.groupBy("site", "topic", "time_of_day").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("url").alias("n_urls"))


def client_daily_visits(history: DataFrame) -> DataFrame:
    """Visits, URLs and per-device sessions per device and calendar day."""
    t = timeline(history, by=("client_id",), keep=("url",))
    return t.groupBy("client_id", F.to_date("datetime").alias("visit_day")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("url").alias("n_urls"),
        F.count_distinct("session_id_20_min").alias("n_sessions"))


def approx_url_count_per_domain(history: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct URLs per site, estimated in one pass by a sketch of 2**lg_k cells.

    Sketches are merged map-side, so a hot site costs no more than any other.
    With the default size the relative standard error is about 0.6%.
    """
    return (history.where(F.col("domain").isNotNull()).groupBy("domain")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).cast("double").alias("approx_urls"))
            .select("domain", F.coalesce("approx_urls", F.lit(0.0)).alias("approx_urls")))


def approx_gap_quantiles(fact: DataFrame, relative_accuracy: float = 0.005,
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, p90 and p99 of the gap before each visit, per site.

    A log-bucket histogram (as in DDSketch): a positive gap v falls in bucket
    ceil(log_g(v)) with g = (1+a)/(1-a), whose midpoint 2 g^i / (g+1) is within
    relative error a of every value in it; zero gaps have their own exact
    bucket. The histogram is a map-side-combined aggregate with at most a few
    thousand rows per site however many visits it has, so a hot site never
    funnels its gaps into one task, and the error bound holds at any scale.
    The quantile is the bucket holding the ceil(q*n)-th smallest gap.
    """
    a = relative_accuracy
    g = (1 + a) / (1 - a)
    v = F.col("seconds_since_last_visit")
    gaps = fact.where(v.isNotNull()).select(
        "domain", F.when(v > 0, F.ceil(F.log(v.cast("double")) / F.lit(math.log(g))))
        .otherwise(F.lit(None)).cast("bigint").alias("_i"), (v <= 0).alias("_zero"), v)
    hist = gaps.groupBy("domain", "_zero", "_i").agg(
        F.count(F.lit(1)).alias("_n"), F.min(v).alias("_min"))
    w = Window.partitionBy("domain").orderBy(F.col("_zero").desc(), "_min")
    hist = hist.select("*", F.sum("_n").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("domain")).alias("_total"))
    rep = F.when(F.col("_zero"), F.col("_min").cast("double")).otherwise(
        F.lit(2.0 / (g + 1)) * F.pow(F.lit(g), F.col("_i").cast("double")))
    picks = []
    for q, name in zip(quantiles, ["p50", "p90", "p99"]):
        k = F.ceil(F.col("_total") * F.lit(q) - F.lit(1e-9))
        picks.append(F.min_by(rep, F.when(F.col("_cum") >= k, F.col("_cum"))).alias(name))
    return hist.groupBy("domain").agg(F.max("_total").alias("n_gaps"), *picks)


def session_topic_mix(visits: DataFrame, classifications: DataFrame,
                      sites: Mapping[str, str] | None = None) -> DataFrame:
    """Per 20-minute session, site and topic label: how many of the session's
    visits carry the label, and their share of all the session's visits.

    ``visits`` has session_id and url, with a row for each visit without a URL too.
    Labels are the latest of each (site, url), exploded on the small labels
    table and de-duplicated per URL before joining the visits by URL.
    """
    sites = dict(sites or DEFAULT_SITES)
    latest = latest_labels(classifications.where(F.col("domain").isin(list(sites))))
    labels = latest.select(F.col("domain").alias("site"), "url",
                           F.explode(F.array_distinct("topics")).alias("topic"))
    sizes = visits.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_visits"))
    hits = (visits.select("session_id", "url").join(labels, "url")
            .groupBy("session_id", "site", "topic").agg(F.count(F.lit(1)).alias("n_labelled")))
    return hits.join(sizes, "session_id").select(
        "session_id", "site", "topic", "n_labelled", "n_visits",
        (F.col("n_labelled") / F.col("n_visits")).alias("share"))


def revisit_intervals(history: DataFrame, relative_accuracy: float = 0.005) -> DataFrame:
    """Per site: revisits (visits to a URL seen before) and the approximate
    median, p90 and p99 of the seconds since the previous visit of the same URL.

    Each URL is its own timeline (``timeline`` with ``by=("url",)``), cut into
    day buckets: a URL holding a large share of all visits is spread over its
    days, and its bucket table has one row per day it was visited.
    """
    per_url = timeline(history.where(F.col("url").isNotNull()), by=("url",), keep=("domain",),
                       thresholds=(), bucket_seconds=86_400)
    revisits = per_url.where(F.col("seconds_since_last_visit").isNotNull())
    q = approx_gap_quantiles(revisits.select("domain", "seconds_since_last_visit"),
                             relative_accuracy)
    return q.select("domain", F.col("n_gaps").alias("n_revisits"), "p50", "p90", "p99")


def monthly_topic_trends(history: DataFrame, classifications: DataFrame,
                         sites: Mapping[str, str] | None = None) -> DataFrame:
    """Per site, topic label and month: the visits carrying the label, their share of the site's
    labelled visits and the change of that share since the month before.

    Months run without gaps from a site's first to its last labelled visit. A share is NULL in a
    month without labelled visits. Visits are counted per URL and month before they meet labels.
    """
    sites = dict(sites or DEFAULT_SITES)
    topics = F.array_distinct(F.array_compact("topics"))
    labels = latest_labels(classifications.where(F.col("domain").isin(list(sites)))).select(
        F.col("domain").alias("site"), "url", topics.alias("topics")).where(F.size("topics") > 0)
    month = F.trunc(F.to_date("datetime"), "month").alias("month")
    visits = history.where(F.col("datetime").isNotNull()).groupBy("url", month).agg(F.count(F.lit(1)).alias("n"))
    labelled = visits.join(labels, "url")
    months = labelled.groupBy("site", "month").agg(F.sum("n").alias("n_labelled"))
    counts = labelled.select("site", "month", "n", F.explode("topics").alias("topic")).groupBy(
        "site", "topic", "month").agg(F.sum("n").alias("n_visits"))

    series = months.groupBy("site").agg(F.sequence(
        F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months")).select(
        "site", F.explode("months").alias("month"))
    grid = counts.select("site", "topic").distinct().join(series, "site")
    share = (F.coalesce("n_visits", F.lit(0)) / F.col("n_labelled")).alias("share")
    shares = grid.join(months, ["site", "month"], "left").join(counts, ["site", "topic", "month"], "left").select(
        "site", "topic", "month", F.coalesce("n_visits", F.lit(0)).alias("n_visits"), share)
    before = F.lag("share").over(Window.partitionBy("site", "topic").orderBy("month"))
    return shares.withColumn("share_change", F.col("share") - before)
