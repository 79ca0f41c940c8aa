"""Streaming feed of newly visited, not yet labelled URLs of configured sites.

Visits arrive in id order. Each micro-batch keeps the visits of configured
sites whose URL has no stored labels, reduces them to one entry per
(domain, url) with its lowest-id visit, and drops entries an earlier batch
already emitted. The sink replaces its own ``load_batch`` partition, so a
batch replayed after a restart emits the same entries again instead of new
duplicates; the emitted table is what a restart resumes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wanderlog.operators import labelling as LB
from wanderlog.sources.sinks import read_parquet_table
from wanderlog.sources.tables import RAW_HISTORY

EMITTED = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("first_id", T.LongType()),
    T.StructField("load_batch", T.LongType()),
])


def emit_batch(batch: DataFrame, batch_id: int, sites: DataFrame, classifications: DataFrame,
               path: str) -> None:
    spark = batch.sparkSession
    entries = LB.unclassified_entries(
        LB.first_entry_per_url(LB.history_for_domains(batch, sites)), classifications)
    earlier = read_parquet_table(spark, path, EMITTED).where(F.col("load_batch") != batch_id) \
        .select("domain", "url")
    fresh = entries.join(earlier, ["domain", "url"], "left_anti")
    (fresh.select("domain", "url", "title", "first_id",
                  F.lit(batch_id).cast("bigint").alias("load_batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(path))


def start_new_url_feed(spark: SparkSession, landing: str, sites: DataFrame,
                       classifications: DataFrame, out: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Watch ``landing`` for visit rows; append new unlabelled entries to ``out``/emitted."""
    reader = spark.readStream.schema(RAW_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    writer = (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
              .foreachBatch(lambda df, batch_id: emit_batch(df, batch_id, sites,
                                                            classifications, f"{out}/emitted")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted_entries(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet_table(spark, f"{out}/emitted", EMITTED).select(
        "domain", "url", "title", "first_id")
