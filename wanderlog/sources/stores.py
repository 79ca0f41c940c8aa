"""Append-only stores of topic definitions and URL labels.

A store is a Parquet folder partitioned by site (``domain``), so the jobs that
work one site at a time read only that site's files. Rows are only ever
appended; jobs exclude what is already stored before appending, which makes a
rerun add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderlog.sources.sinks import append_rows, read_parquet_table
from wanderlog.sources.tables import CLASSIFICATIONS, TOPICS



def _empty_strings():
    return F.array().cast("array<string>")


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """The store at ``path`` in its schema's column order; empty when absent."""
    return read_parquet_table(spark, path, schema).select(*schema.fieldNames())


def seed_store(df: DataFrame, path: str) -> None:
    """Write ``df`` as the initial content of the store at ``path``."""
    df.write.mode("overwrite").partitionBy("domain").parquet(path)


def append_topics(new: DataFrame, path: str, stage: str, created_at=None) -> None:
    """Append topic definitions with ``stage``; missing example lists become []."""
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None \
        else F.localtimestamp()
    batch = F.col("batch_id") if "batch_id" in new.columns else F.lit(None).cast("bigint")
    rows = new.select(
        "domain", F.lit(stage).alias("stage"), batch.cast("bigint").alias("batch_id"),
        "topic_name", F.col("description").cast("string").alias("description"),
        F.coalesce("example_domains", _empty_strings()).alias("example_domains"),
        F.coalesce("example_titles", _empty_strings()).alias("example_titles"),
        stamp.alias("created_at"))
    append_rows(rows.select(*TOPICS.fieldNames()), path, partition_by=("domain",))


def append_classifications(new: DataFrame, path: str, classified_at=None) -> None:
    """Append URL labels stamped with the run time."""
    stamp = F.lit(classified_at).cast("timestamp_ntz") if classified_at is not None \
        else F.localtimestamp()
    rows = new.select("domain", "title", "url", "topics", "label_source",
                      stamp.alias("classified_at"))
    append_rows(rows.select(*CLASSIFICATIONS.fieldNames()), path, partition_by=("domain",))
