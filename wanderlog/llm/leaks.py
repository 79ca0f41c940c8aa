"""Documents that contain benchmark items, found by SimHash and checked exactly.

Every window of a document as long as an item gets two independent 64-bit SimHashes of its
five-word shingles; a window near an item by either is a candidate. A multi-index over four 16-bit blocks of the items' fingerprints returns every
item within MAX_DISTANCE bits of a window: if two fingerprints differ in at most 15 bits,
one of their four blocks differs in at most 3, and the index lists each item under all
values that near. Candidates are confirmed by the exact Jaccard similarity of weighted
shingles, where a shingle that few items share weighs more.

Only windows that overlap a shingle of the benchmark are looked at; any other window has
similarity 0 with every item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlog.llm.batches import keep_batches_small
from wanderlog.llm.word_hashes import in_small_batches, scramble, shingles, text_words
from wanderlog.session import checkpointed

SHINGLE_WORDS = 5
MAX_DISTANCE = 15
BLOCKS = 4
BLOCK_DISTANCE = MAX_DISTANCE // BLOCKS
PART_RUNS = 1024
LISTED_BYTES = 32 << 20  # benchmark text held by one pass over the documents
DRAWS = (0x0, 0x9E3779B97F4A7C15)  # one number for each SimHash
BITS = np.arange(64, dtype=np.uint64)
FOUND = "item_id long, similarity double, first_word long, last_word long"


def signs(hashes: np.ndarray, weights: np.ndarray, draw: int) -> np.ndarray:
    """Each shingle's contribution to the 64 sums of a SimHash: its weight, signed by its bits."""
    bits = (scramble(hashes + np.uint64(draw))[:, None] >> BITS) & np.uint64(1)
    return np.where(bits == 1, weights[:, None], -weights[:, None]).astype(np.float32)


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << BITS).sum(axis=1, dtype=np.uint64)


class Weights:
    """Weight of each shingle, from the number of items of the whole benchmark that hold it."""

    def __init__(self, benchmark: DataFrame) -> None:
        def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in in_small_batches(batches):
                found, starts = shingles(*text_words(list(batch["text"]), lower=True), SHINGLE_WORDS)
                item = np.repeat(np.arange(len(batch)), np.diff(starts))
                yield pd.DataFrame({"item": item, "run": found.view(np.int64)}).drop_duplicates()[["run"]]

        n_items = max(1, benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).count())
        shared = (benchmark.select("text").mapInPandas(runs, "run long")
                  .groupBy("run").agg(F.count("*").alias("n")).where("n > 1").toPandas())
        known = shared["run"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(known)
        self.shared = known[order]
        self.weights = 1.0 + np.log(n_items / shared["n"].to_numpy(np.int64)[order])
        self.most = 1.0 + np.log(n_items)

    def of(self, runs: np.ndarray) -> np.ndarray:
        """Shingles of one item or none weigh most."""
        if not len(self.shared):
            return np.full(len(runs), self.most)
        at = np.minimum(np.searchsorted(self.shared, runs), len(self.shared) - 1)
        return np.where(self.shared[at] == runs, self.weights[at], self.most)


class Benchmark:
    """The items of one pass: their shingles, fingerprints and the multi-index over them."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str | None], weights: Weights) -> None:
        words, offsets = text_words(texts, lower=True)
        runs, starts = shingles(words, offsets, SHINGLE_WORDS)
        sizes = np.diff(offsets)
        kept = np.flatnonzero(sizes > 0)
        self.ids = np.asarray(ids, np.int64)[kept]
        self.sizes = sizes[kept]
        self.items = [np.unique(runs[starts[k] : starts[k + 1]], return_counts=True) for k in kept]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in self.items)]))
        self.weigh = weights.of
        self.prints = [np.array(
            [fingerprints(signs(s, self.weigh(s) * n, draw).sum(axis=0)[None])[0] for s, n in self.items], np.uint64)
            for draw in DRAWS]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True
        self.lists = [self._index(prints) for prints in self.prints]

    @staticmethod
    def _index(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block, where the items near each of its values start, and the items."""
        flips = np.array([
            sum(1 << b for b in chosen)
            for n in range(BLOCK_DISTANCE + 1) for chosen in combinations(range(16), n)
        ], np.int64)
        lists = []
        for block in range(BLOCKS):
            values = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            near = (values[:, None] ^ flips).ravel()
            items = np.repeat(np.arange(len(values)), len(flips))
            order = np.argsort(near, kind="stable")
            lists.append((np.searchsorted(near[order], np.arange((1 << 16) + 1)), items[order]))
        return lists

    def near(self, drawn: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) within MAX_DISTANCE bits, by any of the windows' SimHashes."""
        queries, items = [], []
        for prints, own, block, (cuts, listed) in (
                (prints, own, block, found) for prints, own, lists in zip(drawn, self.prints, self.lists)
                for block, found in enumerate(lists)):
            values = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            counts = cuts[values + 1] - cuts[values]
            query = np.repeat(np.arange(len(prints)), counts)
            within = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
            item = listed[np.repeat(cuts[values], counts) + within]
            close = np.bitwise_count(prints[query] ^ own[item]) <= MAX_DISTANCE
            queries.append(query[close])
            items.append(item[close])
        pairs = np.unique(np.concatenate(queries) * max(1, len(self.ids)) + np.concatenate(items))
        return pairs // max(1, len(self.ids)), pairs % max(1, len(self.ids))

    def touched(self, runs: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item holds."""
        maybe = np.flatnonzero(self.filter[runs >> np.uint64(44)])
        return maybe[np.isin(runs[maybe], self.known)] if len(maybe) else maybe

    def best(self, runs: np.ndarray, n_words: int, hits: np.ndarray, least: float) -> tuple | None:
        """The item most similar to a window of the document, with its similarity and word span.

        `runs` are the document's shingles and `hits` the positions of those known here.
        """
        sizes = np.unique(self.sizes)
        widths = np.maximum(1, np.minimum(sizes, n_words) - SHINGLE_WORDS + 1)
        starts = np.unique((hits[:, None] - np.arange(widths.max())).ravel())
        starts = starts[starts >= 0]
        found: tuple | None = None
        for part in np.unique(starts // PART_RUNS):  # long documents part by part
            low = part * PART_RUNS
            near = runs[low : low + PART_RUNS + widths.max()]
            start, kind = np.meshgrid(starts[starts // PART_RUNS == part] - low, np.arange(len(sizes)))
            fits = start + widths[kind] <= len(near)
            start, kind = start[fits], kind[fits]
            weights, drawn = self.weigh(near), []
            for draw in DRAWS:
                sums = np.zeros((len(near) + 1, 64))
                np.cumsum(signs(near, weights, draw), axis=0, out=sums[1:])
                drawn.append(fingerprints(sums[start + widths[kind]] - sums[start]))
            window, item = self.near(drawn)
            own = self.sizes[item] == sizes[kind[window]]
            for k, first, width in zip(item[own], start[window[own]], widths[kind[window[own]]]):
                similarity = self.similarity(near[first : first + width], k)
                first += low
                if similarity >= least and (found is None or (-similarity, self.ids[k]) < (-found[1], found[0])):
                    last = min(first + self.sizes[k], n_words) - 1
                    found = (int(self.ids[k]), similarity, int(first), int(last))
        return found

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's, repeats counted."""
        own, n_own = self.items[item]
        seen, n_seen = np.unique(window, return_counts=True)
        both, i, j = np.intersect1d(own, seen, assume_unique=True, return_indices=True)
        shared = (self.weigh(both) * np.minimum(n_own[i], n_seen[j])).sum()
        total = (self.weigh(own) * n_own).sum() + (self.weigh(seen) * n_seen).sum() - shared
        return float(shared / total)


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, item_id, similarity, first_word, last_word.

    The four columns tell the benchmark item (item_id, text) most similar to some window of
    the whole text and where the window lies; they are null for a document without a window
    of at least `least`. Upper and lower case A to Z are equal. Null texts hold nothing.
    """
    keep_batches_small(docs.sparkSession)
    benchmark = benchmark.select("item_id", "text").dropna()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // LISTED_BYTES) or 1
    weights = Weights(benchmark)

    def search(part: int, before: DataFrame | None) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()
        rows = rows.sort_values("item_id")
        items = Benchmark(list(rows["item_id"]), list(rows["text"]), weights)
        now = docs.select("doc_id", "text").mapInPandas(_finder(items, least), "doc_id long, " + FOUND)
        if before is not None:
            now = (before.unionByName(now).groupBy("doc_id")
                   .agg(F.max_by(F.struct("item_id", "similarity", "first_word", "last_word"),
                                 F.struct(F.coalesce("similarity", F.lit(-1.0)), -F.col("item_id"))).alias("best"))
                   .select("doc_id", "best.*"))
        return now if parts == 1 else checkpointed(now)  # one part's items are held at a time

    found = None
    for part in range(parts):
        found = search(part, found)
    return found


def _finder(items: Benchmark, least: float):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_batches(batches):
            words, offsets = text_words(list(batch["text"]), lower=True)
            runs, starts = shingles(words, offsets, SHINGLE_WORDS)
            hits = items.touched(runs)
            cuts = np.searchsorted(hits, starts)
            rows: list[tuple] = [(None,) * 4] * len(batch)
            for row in np.flatnonzero(np.diff(cuts)):
                own = runs[starts[row] : starts[row + 1]]
                at = hits[cuts[row] : cuts[row + 1]] - starts[row]
                rows[row] = items.best(own, int(offsets[row + 1] - offsets[row]), at, least) or rows[row]
            out = pd.DataFrame(rows, columns=["item_id", "similarity", "first_word", "last_word"])
            for column in ("item_id", "first_word", "last_word"):
                out[column] = out[column].astype("Int64")
            out["similarity"] = out["similarity"].astype("float64")
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return find


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    leaking = find_leaks(docs, benchmark, least=least).where("item_id IS NOT NULL").select(
        F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["leaking_id"]), "left_anti")
