"""How the sources of a language differ in their words: distances between term distributions.

Texts are counted where they lie, and only counts of terms are shuffled. Few of a language's terms occur in any one source, and all
others share one smoothed probability there. So the distance of two sources is computed from
the terms that occur in them, and the rest is added as a whole.

Probabilities are whole numbers of 10**-9 and sums are exact, so results never depend on how
the data is partitioned.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.llm.batches import keep_batches_small
from wanderlog.llm.word_hashes import in_small_batches
from wanderlog.operators.ordering import top_k
from wanderlog.session import checkpointed

SCALE = 1_000_000_000
SMOOTHING = 5
HELD_TERMS = 1_000_000  # a task sends its counts on when it holds that many
TERM_COUNTS = "lang string, source string, term binary, n long, n_docs long"
GROUP = ["lang", "source"]

# What source_divergence returns for min_docs=30 and top=50, restated for DuckDB over a table `documents`.
REFERENCE_SQL = (files("wanderlog.llm") / "sql" / "source_divergence.sql").read_text("utf-8")

# Letters and all bytes of other characters stay, A to Z as a to z; the rest separates terms.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def source_divergence(docs: DataFrame, *, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    docs has text, lang and source; nulls count as ''. A term is a run of ASCII letters and
    non-ASCII characters, A to Z lower-cased. Each language keeps the terms of at least min_docs
    of its documents. Returned are lang, source, part, item, value and rank (from 1, by falling
    value, then item):
    - part 'pair', a row per other source of the language: the sum of the differences of all
      kept terms' probabilities; 0 if the language keeps no terms;
    - part 'term', the first `top` kept terms that are likelier in the source than in its language.
    A source without texts or terms is compared like any other.
    """
    keep_batches_small(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    texts = docs.select(*GROUP, F.col("text").cast("binary").alias("text"))
    counts = _kept_terms(texts.mapInPandas(_count_terms, TERM_COUNTS), min_docs)

    langs = counts.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = checkpointed(
        docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
        .fillna(0, ["total", "n_terms", "lang_total"])
        .withColumn("base", _probability(F.lit(0), "total", "n_terms")))
    terms = checkpointed(counts.join(groups, GROUP).select(
        *GROUP, "term", "base", _probability("n", "total", "n_terms").alias("p"),
        _probability("lang_n", "lang_total", "n_terms").alias("lang_p")))
    return _pairs(groups, terms).unionByName(_own_terms(terms, top))


def _probability(n: Column | str, total: str, n_terms: str) -> Column:
    """Smoothed probability of a term in whole SCALE-ths, by exact division."""
    n = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)")
    parts = F.greatest(F.col(total) + SMOOTHING * F.col(n_terms), F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", (n + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), parts) + 1


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each source's terms, in parts."""
    groups = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for part in in_small_batches(iter([batch])):
            for lang, source, text in part.itertuples(index=False):
                words = text.translate(TERM_BYTES).split()
                counts, n_docs = groups[lang, source]
                counts.update(words)
                n_docs.update(set(words))
            if sum(len(counts) for counts, _ in groups.values()) > HELD_TERMS:
                yield from _rows(groups)
                groups.clear()
    yield from _rows(groups)


def _rows(groups: dict) -> Iterator[pd.DataFrame]:
    """The counts in order of the terms, because neighbours that start alike compress well."""
    for (lang, source), (counts, n_docs) in groups.items():
        terms = sorted(counts)
        yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": [counts[t] for t in terms],
                            "n_docs": [n_docs[t] for t in terms]})


def _kept_terms(parts: DataFrame, min_docs: int) -> DataFrame:
    """Counts of the terms that occur in min_docs documents of their language; lang_n counts all sources."""
    term = Window.partitionBy("lang", "term")
    return checkpointed(
        parts.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                F.sum("n_docs").over(term).alias("lang_docs"))
        .where(F.col("lang_docs") >= min_docs).drop("lang_docs"))


def _pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Distances of all pairs of a language's sources.

    If no term occurred in either source, all would differ by the same: the difference of the
    two bases. Terms of one source correct this by themselves; few distinct probabilities occur in a
    source, so they are counted first. Terms of both sources are then corrected once more.
    """
    a = groups.select("lang", "source", "base", "n_terms")
    b = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("item_base"))
    apart = F.abs(F.col("base") - F.col("item_base"))
    pairs = a.join(b, "lang").where("source != item")
    rest = pairs.select("lang", "source", "item", (apart * F.col("n_terms")).alias("value"))

    levels = terms.groupBy(*GROUP, "base", "p").agg(F.count("*").alias("n"))
    one = levels.join(b, "lang").where("source != item").select(
        "lang", "source", "item", ((F.abs(F.col("p") - F.col("item_base")) - apart) * F.col("n")).alias("value"))
    one = one.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    others = terms.select("lang", "term", F.col("source").alias("item"), F.col("base").alias("item_base"),
                          F.col("p").alias("item_p"))
    both = terms.join(others, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(
        F.abs(F.col("p") - F.col("item_p")) - F.abs(F.col("p") - F.col("item_base"))
        - F.abs(F.col("item_p") - F.col("base")) + apart).alias("value"))

    def turned(part: DataFrame) -> DataFrame:
        return part.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    total = rest.unionByName(one).unionByName(turned(one)).unionByName(both).unionByName(turned(both)).groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(total, "pair")


def _own_terms(terms: DataFrame, top: int) -> DataFrame:
    """The terms that are likelier in a source than in its language."""
    likelier = terms.where("p > lang_p").select(
        *GROUP, F.col("term").alias("item"), (F.col("p") - F.col("lang_p")).alias("value"))
    return _ranked(top_k(likelier, GROUP, [F.col("value").desc(), F.col("item")], top, salt=F.col("item")), "term")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
