"""Explicit schemas of the stored tables and a reader that applies them.

Every read names its schema: a wrong file fails fast instead of silently
inferring a different type, and the Parquet scan reads only the columns a
query keeps (Catalyst prunes the projection down to ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()
STR_ARRAY = T.ArrayType(T.StringType())

RAW_HISTORY = T.StructType([
    T.StructField("id", L), T.StructField("datetime", TS), T.StructField("title", S),
    T.StructField("url", S), T.StructField("page_transition_qualifier", S),
    T.StructField("favicon_url", S), T.StructField("client_id", S), T.StructField("domain", S),
    T.StructField("time_since_last_visit", S),
])

HISTORY_EXPORTS = T.StructType([
    T.StructField("file_name", S), T.StructField("exported_at", TS), T.StructField("body", S),
])

ACTIVITY_EXPORTS = T.StructType([
    T.StructField("file_name", S), T.StructField("fragment_no", I), T.StructField("html", S),
    T.StructField("uploaded_at", TS),
])

TOPICS = T.StructType([
    T.StructField("domain", S), T.StructField("stage", S), T.StructField("batch_id", L),
    T.StructField("topic_name", S), T.StructField("description", S),
    T.StructField("example_domains", STR_ARRAY), T.StructField("example_titles", STR_ARRAY),
    T.StructField("created_at", TS),
])

CLASSIFICATIONS = T.StructType([
    T.StructField("domain", S), T.StructField("title", S), T.StructField("url", S),
    T.StructField("topics", STR_ARRAY), T.StructField("label_source", S),
    T.StructField("classified_at", TS),
])

ENTRY = T.StructType([T.StructField("title", S), T.StructField("url", S)])

LLM_CALLS = T.StructType([
    T.StructField("call_id", L), T.StructField("domain", S), T.StructField("stage", S),
    T.StructField("batch_id", L), T.StructField("entries", T.ArrayType(ENTRY)),
    T.StructField("reply", S), T.StructField("error", S), T.StructField("called_at", TS),
])

TOPIC_DOMAINS = T.StructType([
    T.StructField("domain", S), T.StructField("scrolling_patterns", STR_ARRAY),
    T.StructField("llm_limit", L), T.StructField("classify_batch", I),
    T.StructField("discovery_batch", I), T.StructField("sample_limit", L),
])

SCHEMAS = {
    "raw_history": RAW_HISTORY,
    "history_exports": HISTORY_EXPORTS,
    "activity_exports": ACTIVITY_EXPORTS,
    "topics": TOPICS,
    "classifications": CLASSIFICATIONS,
    "llm_calls": LLM_CALLS,
    "topic_domains": TOPIC_DOMAINS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
