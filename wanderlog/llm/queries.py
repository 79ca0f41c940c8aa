"""The corpus operators applied to a folder of Parquet tables with their production settings.

Each function takes (spark, folder) and returns one row per document, vector or page of the
whole table. Folders of tokenizer files are found through TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderlog.llm import (
    byte_model,
    divergence,
    leaks,
    mixing,
    repeated_lines,
    repeated_passages,
    similar_sets,
    similar_vectors,
    token_counts,
    token_files,
    toxicity,
    url_rules,
)
from wanderlog.llm.batches import keep_batches_small
from wanderlog.session import checkpointed, shared_dir

TOKEN_LIMIT = 4096
COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_MODEL = "word_bpe_49k.json"
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    model = toxicity.fit(*toxicity.labelled_sample(docs, labels))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a context."""
    keep_batches_small(spark)
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs["text"], tokenizer_file(COUNTING_MODEL)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among the embeddings of each label: links, group and whether the vector stays."""
    return similar_vectors.similar_vectors(_read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes, and from what target."""
    docs = _read(spark, folder, "documents")
    sizes = checkpointed(docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size")))
    taken = mixing.with_plan(sizes, mixing.plan_mix(sizes))
    return taken.select(
        "doc_id", "size", "mix.source_size", "mix.target",
        (F.size("mix.shards") * F.col("size")).cast("long").alias("taken"), F.col("mix.shards").alias("shards"))


def token_files_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, read back from them."""
    path = f"{shared_dir(spark, 'token_files')}/{uuid.uuid4()}"
    token_files.write_token_files(_read(spark, folder, "documents"), path, tokenizer_file(ENCODING_MODEL))
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("tokens")).alias("ids_crc32"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among the documents: runs of three words, at least 90 % in common."""
    return similar_sets.similar_groups(_read(spark, folder, "documents"), words=3, percent=90)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    pages = _read(spark, folder, "pages").select(
        "page_id", url_rules.url_host(F.col("url")).alias("host"), url_rules.url_path(F.col("url")).alias("path"))
    ruled = pages.withColumn("rule", url_rules.matching_rule(F.col("host"), F.col("path"), [*BLOCKED, *ALLOWED]))
    return ruled.withColumn("verdict", url_rules.verdict(F.col("rule"), BLOCKED))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, lines deleted as later copies, and a digest of the text that stays."""
    left = repeated_lines.without_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, words deleted as later copies, and a digest of the words that stay."""
    left = repeated_passages.without_repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark item that each document holds, if any, with its similarity and place."""
    found = leaks.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.withColumn("leaks", F.col("item_id").isNotNull())


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart."""
    return divergence.source_divergence(_read(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a byte model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = byte_model.score_texts(_read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
