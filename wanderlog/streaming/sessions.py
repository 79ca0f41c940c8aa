"""Streaming 20-minute sessions per device, with late visits.

Visits arrive in load order, which is not time order. State is kept per
device and calendar day of the visit: a sorted list of (first visit, last
visit, visit count) intervals. A new visit joins the interval it falls in or
is within the minute gap of, and can bridge two intervals into one; inserting
a visit never widens a gap, so sessions only grow or merge and late visits
are never dropped. Keying by day bounds each state row by one day of a
device's sessions, and spreads a device that holds a large share of all
visits over many keys.

Each trigger emits a new snapshot (version) of every (device, day) it
touched. Reading takes the latest snapshot per (device, day) and merges
intervals that continue across midnight with the same minute-gap rule. The
sink replaces its own ``load_batch`` partition, so a replayed batch after a
restart writes the same snapshot again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from wanderlog.functions.timecols import epoch_micros
from wanderlog.sources.sinks import read_parquet_table
from wanderlog.sources.tables import RAW_HISTORY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE_US = 60_000_000

STATE = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("version", T.LongType()),
])
SNAPSHOT = T.StructType([
    T.StructField("client_id", T.StringType()), T.StructField("day", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("start_us", T.LongType()), T.StructField("end_us", T.LongType()),
    T.StructField("n_visits", T.LongType()),
])


def merge_intervals(intervals: list[tuple[int, int, int]], gap_minutes: int):
    """Merge (start, end, count) intervals whose minute gap is under the bound."""
    merged: list[list[int]] = []
    for start, end, n in sorted(intervals):
        if merged and start // MINUTE_US - merged[-1][1] // MINUTE_US < gap_minutes:
            merged[-1][1] = max(merged[-1][1], end)
            merged[-1][2] += n
        else:
            merged.append([start, end, n])
    return merged


def _update(gap_minutes: int):
    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            starts, ends, counts, version = state.get
            intervals = list(zip(starts, ends, counts))
        else:
            intervals, version = [], 0
        for pdf in batches:
            intervals += [(int(t), int(t), 1) for t in pdf["t_us"]]
        merged = merge_intervals(intervals, gap_minutes)
        version += 1
        state.update(([m[0] for m in merged], [m[1] for m in merged], [m[2] for m in merged],
                      version))
        yield pd.DataFrame({"client_id": [key[0]] * len(merged), "day": key[1], "version": version,
                            "start_us": [m[0] for m in merged], "end_us": [m[1] for m in merged],
                            "n_visits": [m[2] for m in merged]})
    return update


def session_snapshots(visits: DataFrame, gap_minutes: int = 20) -> DataFrame:
    """Streaming snapshots of each touched device's sessions."""
    t_us = epoch_micros(F.col("datetime"))
    points = visits.where(F.col("datetime").isNotNull()).select(
        "client_id", F.floor(t_us / F.lit(86_400_000_000)).cast("bigint").alias("day"),
        t_us.alias("t_us"))
    return points.groupBy("client_id", "day").applyInPandasWithState(
        _update(gap_minutes), SNAPSHOT, STATE, "update", GroupStateTimeout.NoTimeout)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(path))


def start_client_sessions(spark: SparkSession, landing: str, out: str, gap_minutes: int = 20,
                          files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Watch ``landing`` for visit rows and keep ``out``/snapshots current."""
    reader = spark.readStream.schema(RAW_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    snaps = session_snapshots(reader.parquet(landing), gap_minutes)
    writer = (snaps.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out}/checkpoint")
              .foreachBatch(lambda df, batch_id: _write_batch(df, f"{out}/snapshots", batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_sessions(spark: SparkSession, out: str, gap_minutes: int = 20) -> DataFrame:
    """Sessions per device: client_id, session_start, session_end, n_visits.

    Intervals of the latest snapshot per (device, day) are chained across
    days: an interval starts a session unless the previous interval of the
    same device ended fewer than ``gap_minutes`` minute boundaries before it.
    The interval table has one row per session and day, far fewer than visits.
    """
    schema = T.StructType(SNAPSHOT.fields + [T.StructField("load_batch", T.LongType())])
    snaps = read_parquet_table(spark, f"{out}/snapshots", schema)
    key = [F.coalesce(F.col("client_id"), F.lit("")).alias("_k"),
           F.col("client_id").isNull().alias("_kn")]
    snaps = snaps.select("*", *key)
    latest = snaps.groupBy("_k", "_kn", "day").agg(F.max("version").alias("version"))
    rows = snaps.join(latest, ["_k", "_kn", "day", "version"], "left_semi")
    w = Window.partitionBy("_k", "_kn").orderBy("start_us")
    prev_end = F.lag("end_us").over(w)
    starts = F.when(prev_end.isNull() | (F.floor(F.col("start_us") / MINUTE_US)
                                         - F.floor(prev_end / MINUTE_US) >= gap_minutes), 1) \
        .otherwise(0)
    flagged = rows.withColumn("_start", starts)
    numbered = flagged.withColumn("_session", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("_k", "_kn", "_session").agg(
        F.first("client_id").alias("client_id"), F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"), F.sum("n_visits").alias("n_visits"))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return merged.select(
        "client_id", F.timestamp_add("MICROSECOND", F.col("start_us"), epoch).alias("session_start"),
        F.timestamp_add("MICROSECOND", F.col("end_us"), epoch).alias("session_end"),
        F.col("n_visits").cast("bigint").alias("n_visits"))
