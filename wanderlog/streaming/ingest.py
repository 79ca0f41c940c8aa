"""Streaming ingest of browser-history export documents.

Export rows arriving in a landing folder are parsed micro-batch by
micro-batch and their visits appended to a visit table. Progress is kept in
the stream's checkpoint. Each micro-batch writes only its own ``load_batch``
partition of the visit, document and quarantine tables, replacing it, so a
batch replayed after a restart rewrites the same rows instead of adding
them. A document (keyed by a SHA-256 of file name, export time and body) that
an earlier batch already took is skipped, so one arriving twice loads once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wanderlog.functions.urls import site_domain
from wanderlog.session import checkpointed
from wanderlog.sources import history_json as HJ
from wanderlog.sources.sinks import read_parquet_table
from wanderlog.sources.tables import HISTORY_EXPORTS

VISIT_COLUMNS = ["file_name", "position", "datetime", *HJ.TEXT_FIELDS, "domain"]

LOADED_VISITS = T.StructType([
    T.StructField("doc_key", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in HJ.TEXT_FIELDS],
    T.StructField("domain", T.StringType()), T.StructField("load_batch", T.LongType()),
])
LOADED_DOCS = T.StructType([
    T.StructField("doc_key", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("load_batch", T.LongType()),
])
QUARANTINE = T.StructType([
    T.StructField("doc_key", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("load_batch", T.LongType()),
])


def doc_key() -> F.Column:
    return F.sha2(F.concat_ws("\u0001", F.col("file_name"),
                              F.coalesce(F.col("exported_at").cast("string"), F.lit("")),
                              F.col("body")), 256)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``load_batch=batch_id`` of the table at ``path``."""
    (df.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(path))


def load_batch(batch: DataFrame, batch_id: int, visits_path: str, docs_path: str,
               quarantine_path: str) -> None:
    """Parse the documents of one micro-batch not taken by an earlier batch."""
    spark = batch.sparkSession
    keyed = batch.withColumn("doc_key", doc_key()).dropDuplicates(["doc_key"])
    earlier = read_parquet_table(spark, docs_path, LOADED_DOCS) \
        .where(F.col("load_batch") != batch_id).select("doc_key")
    new = checkpointed(keyed.join(earlier, "doc_key", "left_anti"))
    _write_batch(new.select("doc_key", "file_name"), docs_path, batch_id)
    bad = HJ.quarantined_documents(new, carry=("doc_key",))
    _write_batch(bad.select("doc_key", "file_name", "reason"), quarantine_path, batch_id)
    visits = HJ.parse_browser_history(new, carry=("doc_key",))
    _write_batch(visits.select("doc_key", *VISIT_COLUMNS[:-1],
                               site_domain(F.col("url")).alias("domain")), visits_path, batch_id)


def start_history_load(spark: SparkSession, landing: str, out: str,
                       files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Watch ``landing`` for export rows (Parquet files) and load them as they
    arrive into ``out``/visits, with ``out``/documents and ``out``/quarantine
    beside it and the stream's progress in ``out``/checkpoint."""
    reader = spark.readStream.schema(HISTORY_EXPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    paths = (f"{out}/visits", f"{out}/documents", f"{out}/quarantine")
    writer = (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
              .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, *paths)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits loaded so far by ``start_history_load`` into ``out``."""
    return read_parquet_table(spark, f"{out}/visits", LOADED_VISITS).select(*VISIT_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_parquet_table(spark, f"{out}/quarantine", QUARANTINE)
