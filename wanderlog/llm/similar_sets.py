"""Near-copies among texts: all pairs of shingle sets above a Jaccard similarity, as components.

Sets are treated by size. A small set is listed under every subset that a similar set must
share with it, so small sets of two sizes are similar exactly when they meet under one subset. Larger
sets have too many subsets; they are found by scanning inverted lists of shingles. The
boundary is the largest size up to which listing a set's subsets costs no more than listing
its shingles.

For larger sets, two prefix filters keep the lists short. The first keeps the shingles with
the smallest fingerprints: enough of them that similar sets share several. The second keeps
the rarest of these: still enough that similar sets share one. Shingles of passages that many
texts repeat, and texts that resemble nothing, drop out here.

Within one list, all sets are first compared with a single typical one, and the links found
make components. Only sets of different components are then compared with each other, after
cheap bounds on their sizes and on a 256-bit digest of their shingles. So a large group of
copies is joined through its typical member instead of through all its pairs, and no
component is missed: every pair left out is already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.llm.batches import keep_batches_small
from wanderlog.llm.checked_joins import select_ids
from wanderlog.llm.components import connected_components
from wanderlog.llm.word_hashes import in_small_batches, run_hashes, scramble, shingles, text_words
from wanderlog.session import checkpointed

LISTED = (
    "doc_id long, n_shingles long, set_1 long, set_2 long, digest array<long>, subsets array<long>, "
    "prefix array<long>, n_rare long"
)
SETS = "doc_id long, shingles array<long>"
DIGEST_BITS = 256


class Similarity:
    """What a Jaccard similarity of at least percent / 100 asks of set sizes, in whole numbers."""

    def __init__(self, percent: int) -> None:
        if not 50 <= percent <= 100:
            raise ValueError("percent must lie between 50 and 100")
        self.percent = percent
        self.small = 1
        while self.small < 64 and self.n_subsets(self.small + 1) <= 4 * self.first_prefix(self.small + 1):
            self.small += 1

    def shared(self, a: int, b: int) -> int:
        """Least number of shingles that similar sets of sizes a and b share."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def partners(self, n: int) -> range:
        """Sizes of sets that can be similar to one of size n."""
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def n_subsets(self, n: int) -> int:
        return sum(comb(n, self.shared(n, m)) for m in self.partners(n) if self.shared(n, m) <= n)

    def kept(self, n: int) -> int:
        """Shingles of a set of size n of which any similar set shares at least one."""
        return n - -(-self.percent * n // 100) + 1

    def spare(self, n: int) -> int:
        """Shingles that sets of size n or more share among their smallest fingerprints."""
        return max(1, (100 - self.percent) * n // 200)

    def first_prefix(self, n: int) -> int:
        """How many of the smallest fingerprints to list, so that similar sets share `spare`."""
        return min(n, self.kept(n) + self.spare(n) - 1)

    def second_prefix(self, n: int) -> int:
        """How many of the rarest of those to list, so that similar sets still share one."""
        return self.first_prefix(n) - self.spare(self.partners(n)[0]) + 1


def _signed(h: np.ndarray) -> np.ndarray:
    return h.astype(np.uint64).view(np.int64)


def text_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's set of shingles as sorted fingerprints, A to Z and a to z alike."""
    runs, starts = shingles(*text_words(texts, lower=True), words)
    return [np.unique(runs[a:b]) for a, b in zip(starts, starts[1:])]


def _subset_keys(shingle_set: np.ndarray, like: Similarity) -> np.ndarray:
    """Keys of a small set's subsets, for each size of small set that it can be similar to.

    A key stands for the two sizes and the subset; it is even if the sizes are equal.
    """
    n = len(shingle_set)
    keys = []
    for partner in like.partners(n):
        if 0 < partner <= like.small:
            size = like.shared(n, partner)
            subsets = shingle_set[np.array(list(combinations(range(n), size)))]
            stops = np.arange(1, len(subsets) + 1) * size
            found = run_hashes(subsets.ravel(), stops - size, stops)
            sizes = np.uint64(min(n, partner) * 1000 + max(n, partner))
            keys.append(scramble(found + sizes) << np.uint64(1) | np.uint64(n != partner))
    return _signed(np.concatenate(keys))


def _listing(words: int, like: Similarity):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        for batch in in_small_batches(batches):
            rows = []
            for own in text_sets(list(batch["text"]), words):
                n = len(own)
                ends = np.array([0]), np.array([n])
                one = _signed(run_hashes(own, *ends))[0]
                two = _signed(run_hashes(scramble(own + np.uint64(1)), *ends))[0]
                digest = _digest(own) if n else none
                subsets = _subset_keys(own, like) if 0 < n <= like.small else none
                large = like.partners(n)[-1] > like.small if n else False
                prefix = _signed(own[: like.first_prefix(n)]) if large else none
                rows.append((n, one, two, digest, subsets, prefix, like.second_prefix(n) if large else 0))
            out = pd.DataFrame(rows, columns=[f.split()[0] for f in LISTED.split(", ")[1:]])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return listed


def _digest(shingle_set: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of DIGEST_BITS bits."""
    odd = np.bincount((shingle_set & np.uint64(DIGEST_BITS - 1)).astype(np.int64), minlength=DIGEST_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _whole_sets(words: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_batches(batches):
            own = [_signed(s) for s in text_sets(list(batch["text"]), words)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": own})

    return sets


def similar_groups(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    docs has doc_id (unique, not null) and text. A document's set holds its distinct runs of
    `words` words, or all its words as one run if it has fewer. Two documents are linked if
    their sets have a Jaccard similarity of at least percent / 100. Texts without words, and
    nulls, are linked with nothing.
    """
    keep_batches_small(docs.sparkSession)
    like = Similarity(percent)
    listed = checkpointed(docs.select("doc_id", "text").mapInPandas(_listing(words, like), LISTED))
    sets = listed.where("n_shingles > 0").groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    known = checkpointed(
        listed.select("doc_id", "n_shingles", "set_1", "set_2").join(sets, ["set_1", "set_2"], "left")
        .select("doc_id", "n_shingles", "copies", F.coalesce("first_id", "doc_id").alias("first_id")))
    different = select_ids(listed, "doc_id", known.where("doc_id != first_id").select("doc_id"), keep=False)
    links = _small_links(different).unionByName(_large_links(docs, different, known, words, like))
    groups = connected_components(links)
    return (
        known.join(groups, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))


def _small_links(different: DataFrame) -> DataFrame:
    """Links that connect the small sets which meet under a subset, to the smallest id there.

    Where a subset stands for two different sizes, it links sets only if both sizes are there:
    each set is then similar to all sets of the other size.
    """
    subsets = different.where(F.size("subsets") > 0).select("doc_id", "n_shingles", F.explode("subsets").alias("subset"))
    first = subsets.groupBy("subset").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("n"),
        (F.min("n_shingles") < F.max("n_shingles")).alias("two_sizes"),
    ).where((F.col("n") > 1) & (F.col("two_sizes") | (F.col("subset") % 2 == 0)))
    return subsets.join(first, "subset").where("doc_id != other").select("doc_id", "other").distinct()


def _large_links(docs: DataFrame, different: DataFrame, known: DataFrame, words: int, like: Similarity) -> DataFrame:
    """Links that connect every component of the larger sets."""
    lists = checkpointed(_rare_shingles(different, like))
    sets = different.select("doc_id", F.col("n_shingles").alias("n"), "digest")
    texts = docs.select("doc_id", "text")
    typical = F.struct("n_common", "copies", -F.col("doc_id"))
    lists = checkpointed(lists.join(known.select("doc_id", "copies"), "doc_id"))
    middles = lists.groupBy("shingle").agg(F.max_by("doc_id", typical).alias("other"))
    spokes = lists.join(middles, "shingle").where("doc_id != other").select("doc_id", "other").distinct()
    x, y = (sets.alias(side) for side in "xy")
    possible = spokes.join(x, spokes["doc_id"] == F.col("x.doc_id")).join(
        y, (F.col("other") == F.col("y.doc_id")) & _possible("x", "y", like)).select(spokes["doc_id"], "other")
    near = checkpointed(_confirmed(possible, texts, words, like))

    parts = lists.select("shingle", "doc_id").join(
        connected_components(near), F.col("doc_id") == F.col("node"), "left"
    ).select("shingle", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    mixed = parts.groupBy("shingle").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    open_lists = checkpointed(
        parts.join(mixed.select("shingle"), "shingle").join(sets, "doc_id"))
    x, y = open_lists.alias("x"), open_lists.alias("y")
    others = x.join(
        y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.part") != F.col("y.part")) & _possible("x", "y", like),
    ).select(F.col("x.doc_id").alias("doc_id"), F.col("y.doc_id").alias("other")).distinct()
    return near.unionByName(_confirmed(others, texts, words, like))


def _possible(x: str, y: str, like: Similarity) -> Column:
    """Whether the sizes and digests of two sets allow them to be similar.

    A digest holds, for each of its bits, whether an odd number of shingles falls on it; so two
    digests differ in no more bits than the sets differ in shingles.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    shared = F.ceil((n + m) * like.percent / (100 + like.percent))
    apart = sum((F.bit_count(F.get(f"{x}.digest", F.lit(k)).bitwiseXOR(F.get(f"{y}.digest", F.lit(k))))
                 for k in range(DIGEST_BITS // 64)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * like.percent) & (apart <= n + m - 2 * shared)


def _rare_shingles(different: DataFrame, like: Similarity) -> DataFrame:
    """Inverted lists of the second prefix: shingle, doc_id and n_common.

    n_common counts the shingles of the first prefix that other sets hold too.
    """
    first = different.select("doc_id", F.explode("prefix").alias("shingle"))
    common = first.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    repeated = first.join(common, "shingle").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("common"))

    sizes = different.where(F.size("prefix") > 0).select(
        F.col("doc_id").alias("of"), F.size("prefix").alias("listed"), F.col("n_rare").alias("wanted"))
    rare = repeated.join(sizes, F.col("doc_id") == F.col("of")).withColumn("n_common", F.size("common"))
    # Shingles of one set only are the rarest: they fill their share of the prefix and link nothing.
    left = F.col("wanted") - (F.col("listed") - F.col("n_common"))
    return rare.where(left > 0).select(
        "doc_id", "n_common", F.explode(F.slice("common", F.lit(1), left.cast("int"))).alias("c")
    ).select(F.col("c.shingle").alias("shingle"), "doc_id", "n_common")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, like: Similarity) -> DataFrame:
    """The pairs whose whole sets are similar. Only the texts of such pairs are turned into sets."""
    pairs = checkpointed(pairs)
    members = pairs.select("doc_id").union(pairs.select("other"))
    sets = checkpointed(select_ids(texts, "doc_id", members).mapInPandas(_whole_sets(words), SETS))
    own = sets.select(F.col("doc_id"), F.col("shingles").alias("a"))
    others = sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(own, "doc_id").join(others, "other")
        .where(both * (100 + like.percent) >= (F.size("a") + F.size("b")) * like.percent)
        .select("doc_id", "other"))


def first_of_similar(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without later near-copies: of each group the smallest doc_id stays."""
    groups = similar_groups(docs, words=words, percent=percent)
    return select_ids(docs, "doc_id", groups.where("doc_id != component_id").select("doc_id"), keep=False)
