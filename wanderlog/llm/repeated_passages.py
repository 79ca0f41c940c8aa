"""Removing passages that a document with a smaller doc_id already has, word for word.

A repeated passage has at least `window` words. Every document is cut into blocks of seven
words that don't overlap; these are the reference. A run of thirteen words holds a whole block
wherever it starts, so every run of seven words of every document, a window that rolls on word
by word, is looked up among the blocks. Where a block of one document occurs in a later one, the
hit is extended on both sides: all windows of the full length that hold it are compared, and
those found in a smaller doc_id merge into maximal repeats.

Fingerprints travel as packed arrays, dealt by value to groups whose
size is bounded whatever the size of the corpus. Each batch of documents sends a fingerprint once, however many of its documents
hold it, so a passage found everywhere is no larger a group than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.llm.batches import keep_batches_small
from wanderlog.llm.checked_joins import with_few_ranges
from wanderlog.llm.ranges import covered, outside
from wanderlog.llm.word_hashes import in_small_batches, run_hashes, text_words

WINDOW_WORDS = 13
BLOCK_WORDS = 7
GROUP_BYTES = 32 << 20  # text whose runs one group compares
PACKED = "part int, prints binary, docs binary, places binary"
FOUND = "home int, docs binary, places binary"

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # fingerprints, doc_ids and first words


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, all first bytes before all second bytes: these compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _homeward(docs: np.ndarray, places: np.ndarray, parts: int) -> pd.DataFrame:
    """Found runs packed by the part that gathers their document: home, docs and places."""
    home = docs % parts
    order = np.argsort(home, kind="stable")
    docs, places, home = docs[order], places[order], home[order]
    cuts = np.searchsorted(home, np.arange(parts + 1))
    return pd.DataFrame(
        [(k, pack(docs[a:b]), pack(places[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
        columns=["home", "docs", "places"])


def _hits(prints: np.ndarray, docs: np.ndarray, places: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs sorted by print and doc_id: which are hits, and which others must learn of.

    Runs at multiples of `block` are references. A run is a hit if a smaller doc_id has an equal
    reference. If not all runs are references, one that a larger doc_id's run equals is a hit too.
    Each print's first reference and last run tell others all they need.
    """
    new = np.ones(len(prints), bool)
    new[1:] = prints[1:] != prints[:-1]
    group = np.cumsum(new) - 1
    is_reference = places % block == 0
    references = np.flatnonzero(is_reference)
    first = references[np.diff(group[references], prepend=-1) > 0]
    earliest = np.full(new.sum(), np.iinfo(np.int64).max)
    earliest[group[first]] = docs[first]
    hit, telling = docs > earliest[group], np.zeros(len(prints), bool)
    telling[first] = True
    if block > 1:
        last = np.append(new[1:], True)[: len(new)]
        hit |= is_reference & (docs < docs[last][group])
        telling |= last
    return hit, telling


def _hit_ranges(
    table: DataFrame, runs: Callable[[pd.DataFrame], Runs], length: int, block: int, parts: int
) -> DataFrame:
    """The word ranges that hits cover (see `_hits`): doc_id and ranges.

    `runs` lists a batch's runs of `length` words; they are compared in `parts` groups.
    """
    keep_batches_small(table.sparkSession)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_batches(batches):
            prints, docs, places = runs(batch)
            order = np.lexsort((docs, prints))
            prints, docs, places = prints[order], docs[order], places[order].astype(np.int32)
            hit, telling = _hits(prints, docs, places, block)
            # Runs known to be hits need no more search: they pass through some part as they are.
            known = _homeward(docs[hit], places[hit], parts).rename(columns={"home": "part"})
            yield known.assign(prints=b"")[["part", "prints", "docs", "places"]]
            # The others, and those that other batches must learn of, are searched.
            own = ~hit | telling
            prints, docs, places = prints[own], docs[own], places[own]
            part = ((prints >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            yield pd.DataFrame(
                [(k, pack(prints[a:b]), pack(docs[a:b]), pack(places[a:b]))
                 for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
                columns=["part", "prints", "docs", "places"])

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        told = part["prints"].str.len() == 0
        known = part[told].rename(columns={"part": "home"})[["home", "docs", "places"]]
        prints, docs, places = (_joined(part[name][~told], kind)
                                for name, kind in (("prints", "u8"), ("docs", "i8"), ("places", "i4")))
        order = np.lexsort((docs, prints))
        prints, docs, places = prints[order], docs[order], places[order]
        hit, _ = _hits(prints, docs, places, block)
        return pd.concat([known, _homeward(docs[hit], places[hit], parts)])

    def cover(part: pd.DataFrame) -> pd.DataFrame:
        docs, places = _joined(part["docs"], "i8"), _joined(part["places"], "i4")
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order].astype(np.int64)
        new = np.ones(len(docs), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (np.diff(places) > length)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(docs)) - 1
        return pd.DataFrame({"doc_id": docs[first], "low": places[first], "high": places[last] + length})

    met = table.mapInPandas(deal, PACKED).groupBy("part").applyInPandas(meet, FOUND)
    return met.groupBy("home").applyInPandas(cover, "doc_id long, low long, high long").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))


def _joined(packed: pd.Series, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in packed)])


def _rolling(batch: pd.DataFrame) -> Runs:
    """Every run of BLOCK_WORDS words; those at multiples of BLOCK_WORDS are the blocks."""
    words, offsets = text_words(list(batch["text"]), lower=False)
    sizes = np.diff(offsets)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], sizes)
    starts = np.flatnonzero(place + BLOCK_WORDS <= np.repeat(sizes, sizes))
    docs = np.repeat(batch["doc_id"].to_numpy(), sizes)
    return run_hashes(words, starts, starts + BLOCK_WORDS), docs[starts], place[starts]


def _windows(length: int) -> Callable[[pd.DataFrame], Runs]:
    """All runs of `length` words that hold a hit inside the batch's ranges."""

    def runs(batch: pd.DataFrame) -> Runs:
        words, offsets = text_words(list(batch["text"]), lower=False)
        starts, docs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for doc, first, end, ranges in zip(batch["doc_id"], offsets, offsets[1:], batch["ranges"]):
            for r in ranges:
                low = first + max(0, r["low"] - (length - BLOCK_WORDS))
                high = min(end - length, first + r["high"] - BLOCK_WORDS) + 1
                if high > low:
                    starts.append(np.arange(low, high))
                    docs.append(np.full(high - low, doc))
        start, doc = np.concatenate(starts), np.concatenate(docs)
        text = np.searchsorted(offsets, start, "right") - 1
        return run_hashes(words, start, start + length), doc, start - offsets[text]

    return runs


def repeated_ranges(docs: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """The word ranges to delete: doc_id and ranges, a list of (low, high), for documents that have any.

    docs has doc_id (unique, not null) and text. A range is the union of runs of `window` words,
    13 or more, that a document with a smaller doc_id holds.
    """
    if window < 2 * BLOCK_WORDS - 1:
        raise ValueError("window must be at least 13 words")
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)
    near = _hit_ranges(texts, _rolling, BLOCK_WORDS, BLOCK_WORDS, parts)
    near = with_few_ranges(near.select(F.col("doc_id").alias("of"), "ranges"))
    hits = texts.join(near, F.col("doc_id") == F.col("of")).select("doc_id", "text", "ranges")
    return _hit_ranges(hits, _windows(window), window, 1, parts)


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and control characters 9 to 13."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def without_repeated_passages(docs: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with later copies of repeated passages deleted from their texts.

    `text` becomes the kept words joined by one space. Adds n_words, the words before, and
    n_removed. A null text has no words and becomes empty.
    """
    found = with_few_ranges(repeated_ranges(docs, window=window).select(F.col("doc_id").alias("of"), "ranges"))
    columns = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    words, ranges = words_of(docs["text"]), found["ranges"]
    return docs.join(found, docs["doc_id"] == found["of"], "left").select(
        *[docs[c] for c in columns], F.array_join(outside(words, ranges), " ").alias("text"),
        F.size(words).cast("long").alias("n_words"), covered(ranges).alias("n_removed"))
