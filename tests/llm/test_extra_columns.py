"""Columns that the operators do not know stay as they are, even if operators use their names inside."""

import pytest
from pyspark.sql import functions as F

from wanderlog.llm import leaks, mixing, similar_sets, toxicity
from wanderlog.llm.repeated_lines import without_repeated_lines
from wanderlog.llm.repeated_passages import without_repeated_passages
from wanderlog.llm.similar_vectors import similar_vectors

NAMES = ["id", "label", "of", "of_version", "ranges", "all_lines", "all_words", "wanted_id", "leaking_id", "plan_source",
         "plan_block", "mix", "mix_turn", "shard", "turn", "row", "size", "node", "component", "n_links", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    passage = "\n".join(f"line {i} of a passage that two documents share" for i in range(6))
    texts = [passage, f"first\n{passage}\nlast", "a few words only", None, ""]
    rows = [(i, text, "s", *[f"{name} {i}" for name in NAMES]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])


@pytest.mark.parametrize("change", [
    without_repeated_lines, without_repeated_passages, mixing.mixed, similar_sets.first_of_similar,
    lambda docs: leaks.drop_leaks(docs, docs.where("doc_id = 2").select(F.col("doc_id").alias("item_id"), "text")),
])
def test_documents_keep_their_columns(docs, change):
    found = change(docs)
    assert set(docs.columns) <= set(found.columns)
    rows = found.collect()
    assert rows and all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in NAMES)


def test_labelled_sample(docs):
    labels = docs.withColumn("toxic", F.col("doc_id") % 2)
    assert toxicity.labelled_sample(docs.where("doc_id in (1, 2)"), labels)[1] == [1, 0]


def test_vectors_of_different_lengths(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [0.99, 0.01], "a"), (3, [1.0, 0.0, 0.0], "b"), (4, [1.0, 0.01, 0.0], "b"), (5, [0.0, 1.0, 0.0], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    table = table.select("*", *[F.lit("x").alias(name) for name in NAMES if name != "label"])
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
