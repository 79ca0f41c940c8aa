"""HTML activity exports: cards, their fields, the activity log and video log.

Export fragments are cut into cards with built-in string functions. Each card
is tokenised once (``wanderlog.functions.cards.card_parts``); every field is
then a Spark expression over the tokens.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.functions.cards import card_parts
from wanderlog.functions.timecols import epoch_seconds

CARD_MARKER = '<div class="outer-cell'
WATCH_PREFIX = "https://www.vidtube.example/watch?v="
CHANNEL_PREFIX = "https://www.vidtube.example/channel/"
PRODUCT_MARKER = "Produits"
VIDEO_FOLDER = "/Vidtube/"
# French action texts of the video history, as the export writes them.
WATCHED_TEXT = "Vous avez regardé"
SEARCHED_TEXT = "Vous avez recherché"
# Month names of the stamps, without the dot of the short ones, and hours by which zones are ahead of UTC.
MONTHS = ["janv", "févr", "mars", "avr", "mai", "juin", "juil", "août", "sept", "oct", "nov", "déc"]
ZONES = {"CET": 1, "CEST": 2}

CARD_KEYS = ["file_name", "fragment_no", "card_no"]


def read_activity_cards(exports: DataFrame, marker: str = CARD_MARKER) -> DataFrame:
    """One row per card: each fragment is cut before every ``marker``; text
    before the first cut is the page preamble, not a card. Identical export
    rows count once."""
    distinct = exports.dropDuplicates(["file_name", "fragment_no", "uploaded_at", "html"])
    pieces = F.split(F.col("html"), rf"(?=\Q{marker}\E)", -1)
    cards = F.filter(pieces, lambda p: p.startswith(marker))
    return distinct.select("file_name", "fragment_no",
                           F.posexplode(cards).alias("card_no", "card_html")) \
        .withColumn("card_no", F.col("card_no").cast("int"))


def tokenized(cards: DataFrame, keys: Sequence[str] = CARD_KEYS) -> DataFrame:
    """Cards with their tokens in ``_p`` (header, cells, anchors, nodes).

    Tokenising is the Python step, so cards are first spread by the first two keys over
    the shuffle partition count (at least the cluster's cores): a few large
    export files would otherwise hold every card in a handful of tasks, and
    adaptive execution would pack a small de-duplicated input into one. Cards that
    have their tokens already are returned as they are.
    """
    if "_p" in cards.columns:
        return cards
    spark = cards.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = cards.repartition(n, *keys[:2])
    return spread.withColumn("_p", card_parts(F.col("card_html")))


def _main_cell() -> Column:
    return F.try_element_at(F.col("_p.cells"), F.lit(1))


def header_expr() -> Column:
    return F.coalesce(F.array_join(F.col("_p.header"), ""), F.lit(""))


def link_expr() -> Column:
    """First href of the main cell, unwrapped from a search redirect when it
    holds 'q=http' followed later by '&'; '' without one."""
    href = F.try_element_at(_main_cell()["hrefs"], F.lit(1))
    target = F.regexp_extract(href, r"q=(http[^&]*)&", 1)
    return F.coalesce(F.when(target != "", target).otherwise(href), F.lit(""))


def trailing_datetime_expr(n: int = 4) -> Column:
    """Last ``n`` white-space tokens of the main cell's text, or ''."""
    text = F.array_join(_main_cell()["nodes"], " ")
    tokens = F.filter(F.split(text, r"(?U)\s+", -1), lambda t: t != "")
    last = F.array_join(F.slice(tokens, -n, n), " ")
    return F.coalesce(F.when(F.size(tokens) >= n, last), F.lit(""))


def product_expr(marker: str = PRODUCT_MARKER) -> Column:
    """Text of the first content cell containing ``marker``, nodes joined by spaces."""
    texts = F.transform(F.col("_p.cells"), lambda c: F.array_join(c["nodes"], " "))
    hits = F.filter(texts, lambda t: t.contains(marker))
    return F.coalesce(F.try_element_at(hits, F.lit(1)), F.lit(""))


def card_text() -> Column:
    return F.coalesce(F.array_join(F.col("_p.nodes"), "\n"), F.lit(""))


def action_expr() -> Column:
    text = card_text()
    return (F.when(text.contains(WATCHED_TEXT), "Watched")
            .when(text.contains(SEARCHED_TEXT), "Searched").otherwise("Unknown"))


def stamp_pattern(year: int | str | None = None, zone: str | None = None) -> str:
    """day month year, HH:MM:SS ZONE; any one white-space character between tokens."""
    y = re.escape(str(year)) if year is not None else r"\d{4}"
    z = re.escape(zone) if zone is not None else r"\p{Lu}+"
    return rf"(?U)(\d{{1,2}})\s(\p{{L}}+\.?)\s({y}),\s(\d{{2}}:\d{{2}}:\d{{2}})\s({z})"


def date_time_exprs(year=None, zone=None) -> tuple[Column, Column]:
    pattern = stamp_pattern(year, zone)
    text = card_text()
    date = F.concat_ws(" ", *[F.regexp_extract(text, pattern, i) for i in (1, 2, 3)])
    found = F.regexp_extract(text, pattern, 4)
    return (F.when(found != "", date).otherwise(""), found)


def stamp_utc() -> Column:
    """The card's stamp in UTC; NULL without one, and for an unknown month or zone or an
    impossible date or time."""
    day, month, year, time, zone = (F.regexp_extract(card_text(), stamp_pattern(), i) for i in range(1, 6))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.replace(F.lower(month), F.lit("."), F.lit("")))
    hour, minute, second = (F.substring(time, i, 2).try_cast("int") for i in (1, 4, 7))
    local = F.when((month > 0) & (second < 60), F.try_make_timestamp_ntz(
        year.try_cast("int"), month.cast("int"), day.try_cast("int"), hour, minute, second))
    ahead = F.coalesce(*[F.when(zone == z, F.make_dt_interval(hours=F.lit(h))) for z, h in ZONES.items()])
    return local - ahead


def _watch_position(watch_prefix: str) -> Column:
    """1-based position of the first anchor whose href starts with the watch prefix."""
    positions = F.transform(F.col("_p.anchors"), lambda a, i: F.when(
        F.coalesce(a["href"].startswith(watch_prefix), F.lit(False)), i + 1))
    return F.array_min(positions)


def title_channel_exprs(watch_prefix: str = WATCH_PREFIX,
                        channel_prefix: str = CHANNEL_PREFIX) -> tuple[Column, Column, Column]:
    """URL and title of the first watch link; channel from the next anchor."""
    pos = _watch_position(watch_prefix)
    watch = F.try_element_at(F.col("_p.anchors"), pos)
    nxt = F.try_element_at(F.col("_p.anchors"), pos + 1)
    is_channel = F.coalesce(nxt["href"].startswith(channel_prefix), F.lit(False))
    channel = F.when(is_channel, nxt["text"]).otherwise("Unknown")
    return (F.coalesce(watch["href"], F.lit("")), F.coalesce(watch["text"], F.lit("")), channel)


def watch_cards(cards: DataFrame, watch_prefix: str = WATCH_PREFIX) -> DataFrame:
    """Cards holding a link whose href starts with the watch prefix."""
    t = tokenized(cards)
    return t.where(_watch_position(watch_prefix).isNotNull()).select(*CARD_KEYS, "card_html")


def card_fields(cards: DataFrame, n_tokens: int = 4, keys: Sequence[str] = CARD_KEYS) -> DataFrame:
    """Header, URL, Datetime and Product of every card; '' when missing."""
    t = tokenized(cards, keys)
    return t.select(*keys, header_expr().alias("Header"), link_expr().alias("URL"),
                    trailing_datetime_expr(n_tokens).alias("Datetime"),
                    product_expr().alias("Product"))


def parse_activity_log(exports: DataFrame) -> DataFrame:
    """One Header, URL, Datetime, Product row per card of every file."""
    return card_fields(read_activity_cards(exports))


def video_fields(cards: DataFrame, year=None, zone=None, watch_prefix: str = WATCH_PREFIX,
                 channel_prefix: str = CHANNEL_PREFIX, keys: Sequence[str] = CARD_KEYS) -> DataFrame:
    """Date, Time, Action, Title, Channel and URL of every card."""
    t = tokenized(cards, keys)
    date, time = date_time_exprs(year, zone)
    url, title, channel = title_channel_exprs(watch_prefix, channel_prefix)
    return t.select(*keys, date.alias("Date"), time.alias("Time"),
                    action_expr().alias("Action"), title.alias("Title"),
                    channel.alias("Channel"), url.alias("URL"),
                    _watch_position(watch_prefix).isNotNull().alias("_is_watch"))


def parse_video_history(exports: DataFrame, folder: str = VIDEO_FOLDER, **kw) -> DataFrame:
    """One row per watch card of the video-history export files."""
    videos = exports.where(F.col("file_name").contains(folder))
    fields = video_fields(read_activity_cards(videos), **kw)
    return fields.where("_is_watch").drop("_is_watch")


def activity_timeline(history: DataFrame, cards: DataFrame, folder: str = VIDEO_FOLDER) -> DataFrame:
    """Browser visits, general activity and watched videos on one timeline in UTC.

    One row per visit (source 'browser'), per card of the general activity files ('activity')
    and per watch card of the video files ('video'): source, datetime, title and url. Repeats
    stay. Missing texts of cards are NULL, and so is the time of a card without a readable stamp.
    """
    t = tokenized(cards)
    is_video = F.col("file_name").contains(folder)
    video_url, video_title, _ = title_channel_exprs()
    from_cards = t.where(~is_video | _watch_position(WATCH_PREFIX).isNotNull()).select(
        F.when(is_video, "video").otherwise("activity").alias("source"), stamp_utc().alias("datetime"),
        F.nullif(F.when(is_video, video_title).otherwise(header_expr()), F.lit("")).alias("title"),
        F.nullif(F.when(is_video, video_url).otherwise(link_expr()), F.lit("")).alias("url"))
    return history.select(F.lit("browser").alias("source"), "datetime", "title", "url").unionByName(from_cards)


def match_activity_to_visits(timeline: DataFrame, history: DataFrame) -> DataFrame:
    """For every card of an ``activity_timeline``, the nearest browser visit of the same page.

    Returns source, datetime, title, url, visit_id and offset_seconds, the visit's whole
    seconds minus the card's. Of equally near visits the earlier counts, then the lowest id. A
    URL that is percent-encoded as a whole is decoded first. Cards without URL, time or visit
    have neither id nor offset.

    Visits and cards of a page are put in order of time once; each card then looks to the last
    visit before it and, in the reverse order, to the first one after it. No pairs are built.
    """
    url = F.col("url")
    encoded = url.rlike("(?i)^https?%3A")
    decoded = F.coalesce(F.try_url_decode(F.replace(url, F.lit("+"), F.lit("%2B"))), url)
    cards = timeline.where("source != 'browser'").select(
        "source", "datetime", "title", "url", F.when(encoded, decoded).otherwise(url).alias("page"))
    can_match = F.col("page").isNotNull() & F.col("datetime").isNotNull()
    pages = cards.where(can_match).select(F.col("page").alias("url")).distinct()
    visits = (history.where(F.col("datetime").isNotNull()).join(pages, "url", "left_semi")
              .groupBy(F.col("url").alias("page"), "datetime").agg(F.min("id").alias("id")))
    visits = visits.select("page", "datetime", F.struct("datetime", "id").alias("visit"))
    rows = visits.unionByName(cards.where(can_match), allowMissingColumns=True)
    # A visit at the very time of a card comes before it in both orders.
    before, after = (Window.partitionBy("page").orderBy(time, F.col("visit").isNull())
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow)
                     for time in (F.col("datetime").asc(), F.col("datetime").desc()))
    found = rows.select("*", F.last("visit", ignorenulls=True).over(before).alias("a"),
                        F.last("visit", ignorenulls=True).over(after).alias("b")).where("source IS NOT NULL")
    takes_later = F.col("a").isNull() | (
        F.col("b.datetime") - F.col("datetime") < F.col("datetime") - F.col("a.datetime"))
    match = F.when(takes_later, F.col("b")).otherwise(F.col("a"))
    matched = found.select("source", "datetime", "title", "url", match["id"].alias("visit_id"),
                           (epoch_seconds(match["datetime"]) - epoch_seconds(F.col("datetime"))).alias("offset_seconds"))
    none = F.lit(None).cast("bigint")
    return matched.unionByName(cards.where(~can_match).select(
        "source", "datetime", "title", "url", none.alias("visit_id"), none.alias("offset_seconds")))


def channel_watch_counts(video_log: DataFrame) -> DataFrame:
    """Cards, watches and distinct videos per channel of the video log."""
    return video_log.groupBy("Channel").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count(F.when(F.col("Action") == "Watched", 1)).alias("n_watched"),
        F.count_distinct("URL").alias("n_videos"))
