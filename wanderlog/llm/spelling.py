"""Spelling variants: words that differ by one letter, and the common form each rare one stands for.

Comparing all pairs of a vocabulary is out of reach, so only words that share a signature are
compared. A word's letters are a multiset in which one inserted, deleted or replaced letter
changes two members at most. The alphabet is cut into parts; two such changes touch two parts
at most, so near words agree on the letters of all other parts, and on their order. Each word
is therefore listed under what is left of it without each choice of two parts, and near words
always meet under one of these signatures.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.session import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
# Frequent letters first: dealt out in turn, each part of the alphabet gets its share of them.
ALPHABET = [*"etaoinsrhldcumfpgwybvkxjqz", *(chr(c) for c in range(0xC0, 0x100))]
PARTS = 11


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, A to Z lower-cased: doc_id and word, a row for each
    occurrence. A null text has none."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]+"), 0)).alias("word"))


def spelling_variants(words: DataFrame, *, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words, their near words, and the form and root that each is a variant of.

    words has a column word of Latin letters, a row for each occurrence; nulls and words of other
    characters than those of LETTERS count for nothing. Words of at least min_length letters and
    min_count occurrences are returned: word, form, root, n (occurrences), n_near, form_n. Two
    of them are near if one inserted, deleted or replaced letter makes them equal. The form is
    the near word with the most occurrences (the first in code-point order among equals), if it
    has at least `ratio` times as many as the word, else null; form_n is its number. The root is
    where following forms ends, the word itself if it has no form.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to ever more frequent words")
    frequent = checkpointed(
        words.select("word").where(F.col("word").rlike(f"^[{LETTERS}]+$") & (F.char_length("word") >= min_length))
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = _near_words(frequent)
    both = near.unionByName(near.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other")).alias("best"))
    is_variant = F.col("best.other_n") >= F.col("n") * ratio
    found = checkpointed(frequent.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_variant, F.col("best.other")).alias("form"),
        F.when(is_variant, F.col("best.other_n")).alias("form_n")))
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def signatures(word: Column) -> Column:
    """What is left of a word without each choice of two parts of the alphabet, in the word's order.

    The place of the choice comes first, so only equal choices can be equal.
    """
    parts = ["".join(ALPHABET[part::PARTS]) for part in range(PARTS)]
    return F.array(*[F.concat(F.lit(f"{place} "), F.translate(word, a + b, ""))
                     for place, (a, b) in enumerate(combinations(parts, 2))])


def _near_words(frequent: DataFrame) -> DataFrame:
    """Each pair of near words once: word, n, other, other_n."""
    listed = frequent.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    # Both sides have the same columns, so that Spark shuffles the listing once.
    return listed.alias("a").join(listed.alias("b"), "signature").where(
        (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    ).select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()


def _roots(found: DataFrame) -> DataFrame:
    """The end of each chain of forms: word and root, for words that have a form.

    Every round doubles the part of a chain that is followed. As counts grow along a chain, its
    length is bounded by the logarithm of the largest count.
    """
    steps = checkpointed(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = checkpointed(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
