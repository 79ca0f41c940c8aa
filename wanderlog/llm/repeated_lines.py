"""Removing runs of lines that an earlier document already has.

The corpus is one long sequence of line ids, and its suffixes are ordered by prefix
doubling: once runs of h lines have ranks, the pair of ranks at a line and h lines on ranks
runs of 2h lines. Ranks are only kept while a run has a copy, so texts without repeats leave
after the first round. Doubling ends at the length from which all runs are removed. Suffixes
that then share a rank have a common prefix of at least that length: they form one interval
of the suffix array. Its first member is the original, and the run is deleted at all others.
A longer repeated run is a chain of such intervals, so it is deleted as a whole.

Fewer lines are removed too if they hold more than LONG_WORDS words: a passage can be a single
line. Short lines that recur on their own, such as headings, stay.

Everything is built from Spark's own columns and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.llm.checked_joins import with_few_ranges
from wanderlog.llm.mixing import word_count
from wanderlog.llm.ranges import covered, outside
from wanderlog.session import checkpointed

LEAST_LINES = 3
LONG_WORDS = 50


def lines_of(text: Column) -> Column:
    """The lines of a text, without their line feeds; a null text has none."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def _ranked(runs: DataFrame) -> DataFrame:
    """Ranks of the runs (doc_id, version, line, enough, first, second) that occur more than once.

    A rank is the place of the pair (first, second) in their order, so ranks sort as runs do.
    """
    pairs = runs.groupBy("first", "second").agg(F.count("*").alias("n")).where("n > 1").select(
        F.col("first").alias("a"), F.col("second").alias("b"))
    ranks = checkpointed(  # written before use: computed again, the ranks could differ
        pairs.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
        .withColumn("rank", F.monotonically_increasing_id()))
    return runs.join(ranks, (F.col("first") == F.col("a")) & (F.col("second") == F.col("b"))).select(
        "doc_id", "version", "line", "enough", "rank")


def _followed(ranks: DataFrame, distance: int) -> DataFrame:
    """Each run with the rank of the run that starts `distance` lines on, where there is one."""
    on = Window.partitionBy("doc_id", "version").orderBy("line").rangeBetween(distance, distance)
    return ranks.select("doc_id", "version", "line", "enough", F.col("rank").alias("first"),
                        F.first("rank").over(on).alias("second")).where("second IS NOT NULL")


def _enough(least_lines: int, long_words: int) -> Column:
    """From how many lines on a run that starts at a line is removed when it is repeated.

    Only lines that occur more than once need to be there: a repeated run has no others.
    """
    by_line = Window.partitionBy("doc_id", "version").orderBy("line")
    return F.coalesce(*(F.when(F.sum("words").over(by_line.rangeBetween(0, n - 1)) > long_words, n)
                        for n in range(1, least_lines)), F.lit(least_lines))


def _later(ranks: DataFrame, length: int) -> DataFrame:
    """Line ranges (low, high) of the removable runs of one length that occur earlier."""
    ranks = ranks.where(F.col("enough") <= length)
    place = F.struct("doc_id", "version", "line")
    first = ranks.groupBy("rank").agg(F.min(place).alias("original"))
    return ranks.join(first, "rank").where(place > F.col("original")).select(
        "doc_id", "version", F.col("line").alias("low"), (F.col("line") + length).alias("high"))


def repeated_runs(docs: DataFrame, *, least_lines: int = LEAST_LINES, long_words: int = LONG_WORDS) -> DataFrame:
    """The line ranges to delete: doc_id, version and ranges, a list of (low, high).

    Line numbers start at 0 and `high` is the line after the last. A range holds lines of runs
    that occur earlier, in a smaller doc_id or higher up, and have at least least_lines lines or
    more than long_words words. `version` is a hash of the text; rows that share doc_id and text
    count as one document.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of(F.col("text"))).alias(
        "line", "content")).select("doc_id", "version", F.col("line").cast("long").alias("line"),
                                   F.xxhash64("content").alias("id"), word_count(F.col("content")).alias("words"))
    common = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("id").alias("common_id"))
    ranks = {1: checkpointed(
        lines.join(common, F.col("id") == F.col("common_id"))
        .select("doc_id", "version", "line", _enough(least_lines, long_words).alias("enough"), F.col("id").alias("rank")))}
    later = _later(ranks[1], 1)
    for length in range(2, least_lines + 1):
        half = 1 << (length - 1).bit_length() - 1  # the largest power of two below the length
        ranks[length] = checkpointed(_ranked(_followed(ranks[half], length - half)))
        later = later.unionByName(_later(ranks[length], length))

    later = later.groupBy("doc_id", "version", "low").agg(F.max("high").alias("high"))
    by_line = Window.partitionBy("doc_id", "version").orderBy("low")
    before = F.max("high").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    ranges = (
        later.withColumn("opens", F.coalesce(F.col("low") > before, F.lit(True)).cast("int"))
        .withColumn("range", F.sum("opens").over(by_line))
        .groupBy("doc_id", "version", "range")
        .agg(F.min("low").alias("low"), F.max("high").alias("high")))
    return ranges.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))


def without_repeated_lines(
    docs: DataFrame, *, least_lines: int = LEAST_LINES, long_words: int = LONG_WORDS
) -> DataFrame:
    """The documents with the later copies of repeated line runs deleted from their texts.

    Adds n_lines, the lines before, and n_removed. A null text stays null and has no lines; an
    empty one has a single empty line.
    """
    runs = with_few_ranges(repeated_runs(docs, least_lines=least_lines, long_words=long_words).select(
        F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "ranges"))
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    text, ranges = docs["text"], runs["ranges"]
    return docs.join(runs, docs["doc_id"].eqNullSafe(runs["of"]) & (F.xxhash64(text) == runs["of_version"]), "left").select(
        *[docs[c] for c in columns],
        F.when(ranges.isNull(), text).otherwise(F.array_join(outside(lines_of(text), ranges), "\n")).alias("text"),
        F.size(lines_of(text)).cast("long").alias("n_lines"), covered(ranges).alias("n_removed"))
