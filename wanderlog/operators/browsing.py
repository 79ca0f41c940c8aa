"""How time is spent and where browsing leads, within the sessions of each device.

Everything here starts from per-device timelines with 20-minute sessions; visits without a
device share one timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.functions import timecols as tc
from wanderlog.functions import urls as U
from wanderlog.operators.fact import latest_labels
from wanderlog.operators.timeline import timeline, whole_minutes

SESSION_MINUTES = 20
SESSION = ["client_id", "session_id"]
SEARCH_PARAMETERS = ("q", "search_query")


def session_visits(history: DataFrame, *keep: str) -> DataFrame:
    """id, datetime, client_id, session_id and the kept columns of every visit, and its ``dwell``:
    seconds until the next visit of the session, NULL for the session's last."""
    t = timeline(history, by=("client_id",), keep=keep, thresholds=(SESSION_MINUTES,))
    minutes = [whole_minutes(tc.epoch_seconds(F.col(c))) for c in ("datetime", "next_datetime")]
    stays = minutes[1] - minutes[0] < SESSION_MINUTES
    return t.select("id", "datetime", *SESSION[:1], F.col(f"session_id_{SESSION_MINUTES}_min").alias("session_id"),
                    *keep, F.when(stays, F.col("seconds_until_next_visit")).alias("dwell"))


def _minutes_of_sessions(history: DataFrame, *keep: str) -> DataFrame:
    """Visits (datetime, id and the kept columns) with the keys MINUTE, none of which is NULL.

    A busy device can stay in one session for months, so sessions are ordered minute by minute:
    only what a minute passes on to the others is looked at per session. A session's visit
    without a time is its last, in a minute of its own.
    """
    device = F.coalesce(F.concat(F.lit("="), "client_id"), F.lit("")).alias("device")
    minute = F.coalesce(whole_minutes(tc.epoch_seconds(F.col("datetime"))), F.lit((1 << 63) - 1)).alias("minute")
    return session_visits(history, *keep).select(device, "session_id", minute, "datetime", "id", *keep)


MINUTE = ["device", "session_id", "minute"]
IN_MINUTE = ["datetime", "id"]


def page_dwell_time(history: DataFrame) -> DataFrame:
    """Visits, timed visits, and the total and median seconds spent, per URL.

    A dwell is shorter than a session's longest gap, so a page has at most some 1,200 different
    ones. The median is taken from their counts: a page's visits are never gathered.
    """
    visits = session_visits(history, "url").where(F.col("url").isNotNull())
    return visits.groupBy("url").agg(
        F.count("*").alias("n_visits"), F.count("dwell").alias("n_timed"), F.sum("dwell").alias("total_seconds"),
        F.median("dwell").alias("median_seconds"),
    ).select("url", U.url_host(F.col("url")).alias("host"), "n_visits", "n_timed", "total_seconds", "median_seconds")


def domain_session_paths(history: DataFrame) -> DataFrame:
    """Per site: each sequence of first path segments visited within a session, the number of
    sessions with exactly this sequence, and its rank among the site's sequences.

    Ranks come from the few different session counts of a site, not from sorting its sequences.
    """
    segment = U.path_segment(U.url_path(F.col("url")), 1)
    visits = session_visits(history, "url", "domain").select(
        *SESSION, "domain", F.struct(F.col("datetime").isNull().alias("late"), "datetime", "id",
                                     segment.alias("segment")).alias("step"))
    sequences = (
        visits.where(F.col("domain").isNotNull() & F.col("step.segment").isNotNull())
        .groupBy(*SESSION, "domain").agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .groupBy("domain", F.col("steps.segment").alias("sequence")).agg(F.count("*").alias("n_sessions")))
    more = Window.partitionBy("domain").orderBy(F.desc("n_sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sequences.groupBy("domain", "n_sessions").agg(F.count("*").alias("n")).select(
        "domain", "n_sessions", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("rank"))
    return sequences.join(ranks, ["domain", "n_sessions"]).select("domain", "sequence", "n_sessions", "rank")


def site_flows(history: DataFrame) -> DataFrame:
    """Moves between sites within a session, their number and their share of all moves from there.

    Visits in a row to one site are one stay. NULL stands for a session's start (from_domain)
    and end (to_domain).
    """
    visits = _minutes_of_sessions(history, "domain").where(F.col("domain").isNotNull())
    order, minutes = F.struct(*IN_MINUTE), Window.partitionBy(*MINUTE[:2]).orderBy("minute")
    edges = visits.groupBy(*MINUTE).agg(F.min_by("domain", order).alias("first"), F.max_by("domain", order).alias("last")).select(
        *MINUTE, F.lag("last").over(minutes).alias("earlier"), F.lead("first").over(minutes).alias("later"))
    w = Window.partitionBy(*MINUTE).orderBy(*IN_MINUTE)
    visits = visits.select(*MINUTE, "domain", F.lag("domain").over(w).alias("before"), F.lead("domain").over(w).alias("after")).join(
        edges, MINUTE).select("domain", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    last = F.when(F.col("after").isNull(), F.struct(F.col("domain").alias("from_domain"), F.lit(None).alias("to_domain")))
    arrival = F.when(~F.col("domain").eqNullSafe(F.col("before")),
                     F.struct(F.col("before").alias("from_domain"), F.col("domain").alias("to_domain")))
    moves = visits.select(F.explode(F.array_compact(F.array(arrival, last))).alias("move")).groupBy("move").agg(
        F.count("*").alias("n_moves"))
    return moves.select("move.*", "n_moves", (
        F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("move.from_domain"))).alias("share"))


def search_term(url: Column) -> Column:
    """What a URL searches for: lower-cased, white space tidied; '' or NULL if it is no search."""
    query = F.regexp_extract(url, r"(?s)^[^#?]*\?([^#]*)", 1)
    parts = F.filter(F.split(query, "&", -1), lambda part: F.substring_index(part, "=", 1).isin(*SEARCH_PARAMETERS))
    value = F.regexp_extract(F.get(parts, F.lit(0)), "(?s)=(.*)", 1)
    decoded = F.coalesce(F.try_url_decode(value), F.replace(value, F.lit("+"), F.lit(" ")))
    return F.trim(F.regexp_replace(F.lower(decoded), r"(?U)\s+", " "))


def search_outcomes(history: DataFrame) -> DataFrame:
    """Per search term and page: the searches that led to the page, of all searches for the term.

    A search leads to the pages visited after it, until the session's next search or its end. A
    row without a URL counts the searches that led nowhere.
    """
    term = F.nullif(search_term(F.col("url")), F.lit(""))
    visits = _minutes_of_sessions(history, "url").withColumn("term", term)
    earlier = Window.partitionBy(*MINUTE[:2]).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = visits.groupBy(*MINUTE).agg(F.count("term").alias("n")).select(
        *MINUTE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_minute = F.count("term").over(Window.partitionBy(*MINUTE).orderBy(*IN_MINUTE))
    numbered = visits.select(*MINUTE, "url", "term", in_minute.alias("n")).join(before, MINUTE).withColumn(
        "search", F.col("before") + F.col("n"))
    per_search = [*MINUTE[:2], "search"]
    searches = numbered.where("term IS NOT NULL").select(*per_search, "term")
    pages = numbered.where("search > 0 AND term IS NULL AND url IS NOT NULL").select(*per_search, "url").distinct()
    found = searches.join(pages, per_search, "left").groupBy("term", "url").agg(F.count("*").alias("n_led_here"))
    totals = searches.groupBy("term").agg(F.count("*").alias("n_searches"))
    return found.join(totals, "term").select("term", "url", "n_led_here", "n_searches")


def time_spent_by_topic(history: DataFrame, classifications: DataFrame) -> DataFrame:
    """Seconds spent per day, site and topic, the visits they come from and their share of the day.

    A visit's time is divided equally among the topics of its page; without any it counts
    under topic NULL. So a day's seconds add up to all its measured time.
    """
    visits = session_visits(history, "url", "domain").where(F.col("dwell").isNotNull())
    pages = visits.groupBy(F.to_date("datetime").alias("day"), "domain", "url").agg(
        F.count("*").alias("n"), F.sum("dwell").alias("dwell"))
    labels = latest_labels(classifications).select(
        "domain", "url", F.array_distinct(F.array_compact("topics")).alias("topics"))
    parts = pages.join(labels, ["domain", "url"], "left").select(
        "day", "domain", F.explode_outer("topics").alias("topic"), "n",
        (F.col("dwell") / F.greatest(F.coalesce(F.size("topics"), F.lit(0)), F.lit(1))).alias("seconds"))
    topics = parts.groupBy("day", "domain", "topic").agg(F.sum("n").alias("n_visits"), F.sum("seconds").alias("seconds"))
    days = pages.groupBy("day").agg(F.sum("dwell").alias("whole"))
    return topics.join(days, "day").select("day", "domain", "topic", "n_visits", "seconds", (
        F.col("seconds") / F.nullif(F.col("whole"), F.lit(0))).alias("share"))
