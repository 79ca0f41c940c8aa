"""Visit timelines: neighbours, gaps, session flags and session ids.

A timeline is the visits of one group (the whole history by default, or one
device with ``by=("client_id",)``) ordered by ``datetime`` with NULL times last,
then by ``id``. A row starts a session when it is first, when the row before it
has no time, or when the minute gap to it reaches the threshold.

Scale plan. A plain ``Window.orderBy`` over the whole history runs in a single
task. Instead the rows are cut into *buckets* that are contiguous in the order:
one per calendar minute of visit time, plus ranges of ``id`` for rows without a
time. Then

1. one aggregate builds the small bucket table (per bucket: first and last
   time, row count) - at most one row per minute per timeline;
2. a window over that small table gives each bucket its neighbouring buckets'
   boundary times and its session starts; because visits inside one minute are
   never more than a minute apart, a session can only start on the first row of
   a minute, so session ids are a prefix sum over buckets, not over visits;
3. one window partitioned by bucket gives each visit its in-bucket neighbours,
   falling back to the broadcast boundary times at the bucket edges.

So the visits are shuffled once, by bucket, and no task holds a whole timeline.
The bucket table is joined on the window's own partitioning keys, so the
visits are not shuffled again for the join; adaptive execution turns that join
into a broadcast at run time when the bucket table's measured size is under the
broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.functions import timecols as tc

NULL_TIME_BUCKET_IDS = 1 << 20
MAX_BUCKET_ROWS = 1_000_000


def whole_minutes(s: Column) -> Column:
    """floor(s / 60) in integer arithmetic."""
    return ((s - F.pmod(s, F.lit(60))) / 60).cast("bigint")


def _key_columns(by: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Non-null stand-ins for the grouping columns, so joins stay plain equi-joins."""
    cols, names = [], []
    for i, c in enumerate(by):
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_kv{i}"))
        cols.append(F.col(c).isNull().alias(f"_kn{i}"))
        names += [f"_kv{i}", f"_kn{i}"]
    return cols, names


def _split_hot_buckets(base: DataFrame, key_names: list[str], bucket_seconds: int,
                       max_rows: int) -> DataFrame:
    """Add ``_sub``: 0, or for a bucket with more than ``max_rows`` visits, the
    index of its equal time slice (as many slices as needed for about
    ``max_rows`` visits each at an even rate).

    The table of such buckets has at most rows / ``max_rows`` entries, a bound
    proven by construction, so it is broadcast. Slices are equal in time, so
    a burst packed into a fraction of one slice still shares a task.
    """
    counts = (base.where(~F.col("_isnull")).groupBy(*key_names, "_b")
              .agg(F.count(F.lit(1)).alias("_n")))
    hot = counts.where(F.col("_n") > max_rows).select(
        *key_names, "_b", F.lit(False).alias("_isnull"),
        F.ceil(F.col("_n") / F.lit(max_rows)).cast("bigint").alias("_k"))
    joined = base.join(F.broadcast(hot), [*key_names, "_isnull", "_b"], "left")
    width = bucket_seconds * 1_000_000
    offset = tc.epoch_micros(F.col("datetime")) - F.col("_b") * F.lit(width)
    sub = F.when(F.col("_k").isNull(), F.lit(0)).otherwise(
        F.floor(offset * F.col("_k") / F.lit(width)))
    return joined.withColumn("_sub", sub.cast("bigint")).drop("_k")


def timeline(history: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = (),
             thresholds: Sequence[int] = (20, 5),
             null_time_bucket_ids: int = NULL_TIME_BUCKET_IDS,
             bucket_seconds: int = 60,
             max_bucket_rows: int | None = MAX_BUCKET_ROWS) -> DataFrame:
    """Per visit: neighbours, gaps, session-start flags and session ids.

    Returns ``id``, ``datetime``, the ``by`` and ``keep`` columns, then
    ``prev_datetime``, ``next_datetime``, ``seconds_since_last_visit``,
    ``minutes_since_last_visit``, ``seconds_until_next_visit`` and, per
    threshold t, ``flag_<t>_min_new_session`` and ``session_id_<t>_min``.

    Session columns need minute buckets. With ``thresholds=()`` only
    neighbours and gaps are computed, and ``bucket_seconds`` may be coarser:
    timelines whose visits rarely share a minute (one per URL, say) then
    still get a bucket table much smaller than the visits.

    A bucket with more than ``max_bucket_rows`` visits is cut into equal time
    slices, so one busy minute is not sorted by one task. Slices after a
    minute's first cannot start a session (their gap to the slice before is
    under a minute), so session ids are unchanged.
    """
    if thresholds and bucket_seconds != 60:
        raise ValueError("session columns need minute buckets (bucket_seconds=60)")
    carried = list(dict.fromkeys([*by, *keep]))
    key_cols, key_names = _key_columns(by)
    s = tc.epoch_seconds(F.col("datetime"))
    base = history.select(
        "id", "datetime", *[c for c in carried if c not in ("id", "datetime")], *key_cols,
        F.col("datetime").isNull().alias("_isnull"),
        F.when(F.col("datetime").isNotNull(),
               whole_minutes(s) if bucket_seconds == 60
               else F.floor(s / F.lit(bucket_seconds)).cast("bigint"))
         .otherwise(F.floor(F.col("id") / F.lit(null_time_bucket_ids)).cast("bigint")).alias("_b"),
    )
    if max_bucket_rows:
        base = _split_hot_buckets(base, key_names, bucket_seconds, max_bucket_rows)
    else:
        base = base.withColumn("_sub", F.lit(0).cast("bigint"))
    bucket_keys = [*key_names, "_isnull", "_b", "_sub"]
    order = ["_isnull", "_b", "_sub"]

    # 1. small bucket table
    buckets = base.groupBy(*bucket_keys).agg(
        F.min("datetime").alias("_first_dt"), F.max("datetime").alias("_last_dt"),
        F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*key_names).orderBy(*order)
    prev_exists = F.lag(F.lit(True)).over(wb).isNotNull()
    prev_is_null_time = F.lag("_isnull").over(wb)
    prev_minute = F.lag("_b").over(wb)
    buckets = buckets.select(
        *bucket_keys, "_n",
        F.lag("_last_dt").over(wb).alias("_prev_last_dt"),
        F.lead("_first_dt").over(wb).alias("_next_first_dt"),
        *[
            F.when(~prev_exists | prev_is_null_time, 1)
             .when(~F.col("_isnull") & (F.col("_b") - prev_minute >= t), 1)
             .otherwise(0).alias(f"_start{t}")
            for t in thresholds
        ],
    )
    before = Window.partitionBy(*key_names).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *bucket_keys, "_prev_last_dt", "_next_first_dt",
        *[f"_start{t}" for t in thresholds],
        *[
            F.coalesce(F.sum(
                F.col(f"_start{t}") + F.when(F.col("_isnull"), F.col("_n") - 1).otherwise(0)
            ).over(before), F.lit(0)).alias(f"_before{t}")
            for t in thresholds
        ],
    )

    # 2. one pass over the visits, partitioned by bucket
    wv = Window.partitionBy(*bucket_keys).orderBy("datetime", "id")
    rn = F.row_number().over(wv)
    visits = base.select(
        "*",
        rn.alias("_rn"),
        F.lag("datetime").over(wv).alias("_lag_dt"),
        F.lead("datetime").over(wv).alias("_lead_dt"),
    )
    joined = visits.join(buckets, bucket_keys, "inner")
    prev_dt = F.when(F.col("_rn") == 1, F.col("_prev_last_dt")).otherwise(F.col("_lag_dt"))
    next_dt = F.coalesce(F.col("_lead_dt"), F.col("_next_first_dt"))
    s_prev, s_next = tc.epoch_seconds(F.col("prev_datetime")), tc.epoch_seconds(F.col("next_datetime"))
    out = joined.select(
        "id", "datetime", *[c for c in carried if c not in ("id", "datetime")],
        "_rn", "_isnull", *[f"_start{t}" for t in thresholds], *[f"_before{t}" for t in thresholds],
        prev_dt.alias("prev_datetime"), next_dt.alias("next_datetime"),
    )
    extra_in_null = F.when(F.col("_isnull"), F.col("_rn") - 1).otherwise(0)
    flag_rest = F.when(F.col("_isnull"), 1).otherwise(0)
    out = out.select(
        "id", "datetime", *[c for c in carried if c not in ("id", "datetime")],
        "prev_datetime", "next_datetime",
        (s - s_prev).alias("seconds_since_last_visit"),
        (whole_minutes(s) - whole_minutes(s_prev)).alias("minutes_since_last_visit"),
        (s_next - s).alias("seconds_until_next_visit"),
        *[
            F.when(F.col("_rn") == 1, F.col(f"_start{t}")).otherwise(flag_rest)
             .cast("int").alias(f"flag_{t}_min_new_session")
            for t in thresholds
        ],
        *[
            (F.col(f"_before{t}") + F.col(f"_start{t}") + extra_in_null)
            .cast("bigint").alias(f"session_id_{t}_min")
            for t in thresholds
        ],
    )
    return out


def neighbor_visits(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Previous and next visit time on the timeline; NULL at the ends."""
    t = timeline(history, by=by)
    return t.select("id", "datetime", "prev_datetime", "next_datetime")


def visit_gaps(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Whole seconds since the previous visit, minute boundaries crossed, and seconds to the next."""
    t = timeline(history, by=by)
    return t.select("id", "seconds_since_last_visit", "minutes_since_last_visit",
                    "seconds_until_next_visit")


def session_flags(history: DataFrame, by: Sequence[str] = (),
                  minutes: Sequence[int] = (20, 5)) -> DataFrame:
    """1 where a visit opens a new session under each minute threshold, else 0."""
    t = timeline(history, by=by, thresholds=minutes)
    return t.select("id", *[f"flag_{m}_min_new_session" for m in minutes])


def session_ids(history: DataFrame, by: Sequence[str] = (),
                minutes: Sequence[int] = (20, 5)) -> DataFrame:
    """Running session numbers, dense from 1, under each minute threshold."""
    t = timeline(history, by=by, thresholds=minutes)
    return t.select("id", *[f"session_id_{m}_min" for m in minutes])


def gap_category(history: DataFrame, long_gap: int = tc.LONG_GAP) -> DataFrame:
    t = visit_gaps(history)
    return t.select("id", "seconds_since_last_visit",
                    tc.gap_category(F.col("seconds_since_last_visit"), long_gap)
                    .alias("seconds_since_last_visit_categories"))


def attention_span(history: DataFrame, long_gap: int = tc.LONG_GAP) -> DataFrame:
    t = visit_gaps(history)
    return t.select("id", "seconds_since_last_visit",
                    tc.attention_span(F.col("seconds_since_last_visit"), long_gap)
                    .alias("attention_span"))


def session_columns(t: DataFrame, long_gap: int = tc.LONG_GAP) -> list[Column]:
    """The sessionize output columns of a ``timeline`` result."""
    gap = F.col("seconds_since_last_visit")
    return [
        "id", "seconds_since_last_visit", "minutes_since_last_visit", "seconds_until_next_visit",
        tc.gap_category(gap, long_gap).alias("seconds_since_last_visit_categories"),
        tc.attention_span(gap, long_gap).alias("attention_span"),
        "session_id_20_min", "session_id_5_min",
    ]


def sessionize(history: DataFrame, by: Sequence[str] = (),
               long_gap: int = tc.LONG_GAP) -> DataFrame:
    """Gaps, gap categories and 20- and 5-minute session ids per visit."""
    t = timeline(history, by=by)
    cols = session_columns(t, long_gap)
    return t.select(*cols, *by)


def sessionize_by_client(history: DataFrame, long_gap: int = tc.LONG_GAP) -> DataFrame:
    """Sessions per device; NULL ``client_id`` rows form one more timeline."""
    return sessionize(history, by=("client_id",), long_gap=long_gap)


def time_features(history: DataFrame) -> DataFrame:
    """Weekday (0 = Sunday), hour and named part of day, from the time as stored."""
    ts = F.col("datetime")
    return history.select("id", tc.day_of_week(ts).alias("day_of_week"),
                          tc.hour_of_day(ts).alias("hour_of_day"),
                          tc.time_of_day(ts).alias("time_of_day"))


def time_of_day(history: DataFrame) -> DataFrame:
    return history.select("id", tc.time_of_day(F.col("datetime")).alias("time_of_day"))
