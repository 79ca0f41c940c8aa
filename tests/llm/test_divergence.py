"""Source divergence against SQL that compares all pairs over all terms."""

import duckdb
import pandas as pd

from wanderlog.llm import divergence
from wanderlog.llm.divergence import REFERENCE_SQL, source_divergence

DOCS = "lang string, source string, text string, item string, n int"


def expected(docs):
    db = duckdb.connect()
    db.register("documents", docs.select("lang", "source", "text").toPandas())
    return sorted(db.sql(REFERENCE_SQL).fetchall())


def found(docs, **options):
    return sorted(tuple(r) for r in source_divergence(docs, **options).collect())


def test_equals_sql_on_stored_documents(odd_docs):
    assert found(odd_docs) == expected(odd_docs)


def test_copies_nulls_and_sources_without_terms(spark):
    rows = [("en", "a", "Red red ÉTÉ fish", "x", 1)] * 25 + [("en", "b", "Red red ÉTÉ fish", "x", 1)] * 7
    rows += [("en", "b", f"blue fish {i}", "x", 1) for i in range(40)] + [("en", None, "12 34", "x", 1)]
    rows += [("fr", "a", "seul", None, 1), ("fr", "b", None, None, 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert found(docs) == expected(docs)
    assert ("fr", "a", "pair", "b", 0, 1) in found(docs)


def test_only_the_first_terms_are_returned(spark):
    rows = [("en", "a", "one two three", None, 1), ("en", "b", "two", None, 1)]
    terms = [r[3] for r in found(spark.createDataFrame(rows, DOCS), min_docs=1, top=1) if r[2] == "term"]
    assert terms == ["one", "two"]


def test_no_documents(spark):
    assert found(spark.createDataFrame([], DOCS)) == []


def test_texts_are_counted_where_they_lie():
    """Counting takes the documents as they are stored, copies included, without dealing them out first."""
    docs = pd.DataFrame({"lang": "en", "source": ["a", "b", "a"], "text": [b"One two one", b"One two one", b"TWO"]})
    counts = pd.concat(divergence._count_terms(iter([docs])))
    assert [*counts.itertuples(index=False, name=None)] == [
        ("en", "a", b"one", 2, 1), ("en", "a", b"two", 2, 2), ("en", "b", b"one", 2, 1), ("en", "b", b"two", 1, 1)]
