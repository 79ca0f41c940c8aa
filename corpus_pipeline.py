"""From raw documents to token files: five stages, each over all that the one before kept.

`run(spark, folder)` reads documents.parquet, labels.parquet and benchmark.parquet from a
folder and returns the last stage's rows. Each stage's result is written to the shared folder
and read again, so a lost executor repeats one stage's work at most.

Tables may have more columns than the stages use; those of documents stay as they are up to
the last stage. Null texts and sources are kept: a null text has no words, resembles nothing
and becomes a document with the end id alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wanderlog.llm import leaks, mixing, similar_sets, token_files, toxicity
from wanderlog.llm.queries import ENCODING_MODEL, tokenizer_file
from wanderlog.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a machine fitted on the labelled ones does not call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(*toxicity.labelled_sample(docs, labels)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return similar_sets.first_of_similar(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed to the weights of their sources; some are taken twice, some not at all."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the mix, written as token files and read back: doc_id, start, n_tokens, tokens."""
    path = f"{shared_dir(spark, 'token_files')}/{uuid.uuid4()}"
    token_files.write_token_files(docs, path, tokenizer_file(ENCODING_MODEL))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = f"{shared_dir(spark, 'corpus')}/{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
