import os
import shutil
import time

from pyspark.sql import functions as F

from wanderlog.operators import labelling as LB
from wanderlog.operators import timeline as TL
from wanderlog.sources.sinks import read_csv, string_schema, write_csv
from wanderlog.sources.tables import read_table
from wanderlog.streaming import new_urls, sessions


def test_csv_round_trip_keeps_empty_strings(spark, tmp_path):
    # A made-up row with the characters CSV must quote or keep.
    rows = [("", 'He said "hi", then left', "line1\nline2", " padded ", "Thé", None)]
    cols = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = str(tmp_path / "out")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, string_schema(cols)).collect()
    assert [tuple(r) for r in back] == rows


def _stage(df, root, files, order=None):
    staging = os.path.join(root, "staging")
    (df.repartitionByRange(files, order).sortWithinPartitions(order) if order
     else df.repartition(files)).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


_LAST_STAMP = [time.time() - 10_000]


def _copy_in_order(paths, landing):
    """Copy files so that each has a later modification time than any copied
    before: the file source reads arrivals in that order."""
    for p in paths:
        target = os.path.join(landing, os.path.basename(p))
        shutil.copy(p, target)
        _LAST_STAMP[0] += 1
        os.utime(target, (_LAST_STAMP[0], _LAST_STAMP[0]))


def _arrive(parts, landing, start):
    os.makedirs(landing, exist_ok=True)
    for wave in (parts[:2], parts[2:], parts[:1]):
        for p in wave:
            # the last wave repeats a file under a new name: rows arriving twice
            name = os.path.basename(p) if wave is not parts[:1] else "again-" + os.path.basename(p)
            shutil.copy(p, os.path.join(landing, name))
        start().awaitTermination()


def test_stream_sessions_equal_batch_sessions(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, "raw_history")
    parts = _stage(history, str(tmp_path), 5, "id")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _copy_in_order(parts[:3], landing)
    sessions.start_client_sessions(spark, landing, out, files_per_batch=1).awaitTermination()
    _copy_in_order(parts[3:], landing)
    sessions.start_client_sessions(spark, landing, out, files_per_batch=1).awaitTermination()
    got = sorted(map(str, sessions.current_sessions(spark, out).collect()))
    batch = TL.timeline(history.where(F.col("datetime").isNotNull()), by=("client_id",))
    want = batch.groupBy("client_id", "session_id_20_min").agg(
        F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"),
        F.count(F.lit(1)).alias("n_visits")).drop("session_id_20_min")
    want = sorted(map(str, want.collect()))
    assert got == want


def test_stream_new_urls_equal_unclassified_entries(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, "raw_history")
    sites = read_table(spark, odd_dir, "topic_domains")
    labels = read_table(spark, odd_dir, "classifications")
    parts = _stage(history, str(tmp_path), 4, "id")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for half in (parts[:2], parts[2:], []):
        _copy_in_order(half, landing)
        new_urls.start_new_url_feed(spark, landing, sites, labels, out,
                                    files_per_batch=1).awaitTermination()
    got = sorted(map(str, new_urls.emitted_entries(spark, out).collect()))
    want = sorted(map(str, LB.pending_entries(history, labels, sites)
                      .select("domain", "url", "title", "first_id").collect()))
    assert got == want


def test_texts_with_backslashes_are_not_read_as_null(spark, tmp_path):
    texts = ["\\N", "\\", "\\\\N", "a\\N", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string")
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))
