"""Log-probabilities of texts under a byte model learned from other texts.

The model is prediction by partial matching. Every byte of a text is predicted from the ORDER
bytes before it, across the borders of words. The longest context that was seen in training is
asked first. If the byte never followed it, an escape is paid, in proportion to how many
different bytes did, and the next shorter context is asked, without the bytes already ruled
out. So familiar phrases cost little, and words never seen are still spelled from familiar parts.

A byte and the bytes before it are a gram. Texts are gathered in blocks, and each block counts
its different grams once. They are dealt to parts by the last bytes of context, each part prices its
grams over the whole corpus, and each block gets back the prices of its own. No task holds the
whole model.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.llm.batches import keep_batches_small
from wanderlog.llm.word_hashes import in_small_batches, scramble
from wanderlog.session import checkpointed, shared_dir

ORDER = 5
LOCAL_ORDER = 2  # grams are dealt out by so many bytes of context; shorter contexts fit in one table
END = b"\n"  # the end of a text is a word of its own, which no other word can equal
BLOCK_BYTES = 32 << 20
SLICE_BYTES = 1 << 18  # so many bytes of a block are compared at once
GRAMS_HELD = 1 << 18
PART_BYTES = 16 << 20  # there is one part of the grams for so many bytes of text

BLOCKS = ("block long, doc_ids array<long>, stops array<int>, tokens array<int>, words array<binary>, counts array<long>, "
          "grams array<array<long>>, gram_counts array<array<int>>, pairs array<int>, pair_counts array<long>")
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double, new_words long"


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Token counts and log10-probabilities of all texts, learned from those for which `learn` is true.

    docs has doc_id and text. A to Z count as a to z. Tokens are the words of a text and one end;
    a null or empty text has the end alone. Returned are, for every row: doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens (tokens of the training texts), base_score
    and score. base_score takes each token by its share of the training tokens, all counts
    raised by one and one unknown token added; score is the byte model's, which reads the tokens
    with a space after each. Without training texts every byte is as likely as any other.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    path = f"{shared_dir(spark, 'byte_model')}/{uuid.uuid4()}"
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    docs.select("doc_id", text, F.coalesce(learn, F.lit(False)).alias("learn")
                ).mapInPandas(_blocks(parts), BLOCKS).write.parquet(path, compression="zstd")
    blocks = spark.read.parquet(path)

    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).groupBy("w.words").agg(
        F.sum("w.counts").alias("n"), F.collect_list(F.struct("block", "place")).alias("uses")).where("n > 0")
    counts = words.select("n", F.posexplode("uses").alias("use", "u")).select(
        F.col("u.block").alias("to_block"), "u.place", "n", (F.col("use") == 0).alias("is_first"),
        F.lit(None).cast("array<float>").alias("prices"))
    prices = _gram_prices(blocks).select(
        "to_block", "place", F.lit(0).cast("long").alias("n"), F.lit(False).alias("is_first"), "prices")
    scored = checkpointed(
        blocks.select("block", "doc_ids", "stops", "tokens", "words").groupBy("block")
        .cogroup(counts.unionByName(prices).groupBy("to_block")).applyInPandas(_text_scores(parts), SCORES))
    total = blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    distinct = scored.agg(F.sum("new_words")).first()[0] or 0
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * F.log10(F.lit(total + distinct + 1))).alias("base_score"), "score")


def _blocks(parts: int):
    """Blocks of texts as numbers of their words, with how often each word and gram occurs in training texts."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = count(TaskContext.get().partitionId() << 32)
        ids, tokens, learned, size = [], [], [], 0
        places = defaultdict(count().__next__)

        def block() -> pd.DataFrame:
            sizes = [len(t) for t in tokens]
            flat = np.concatenate(tokens)
            gram, n = _different_grams(_slices(np.array(list(places), object), tokens), learned, parts)
            ends = np.cumsum(np.bincount(_part_of(gram, parts), minlength=parts))[:-1]
            pair_counts = np.bincount(gram & 0xFFFF, n).astype(np.int64)
            pairs = np.flatnonzero(pair_counts)
            return pd.DataFrame({
                "block": [next(number)], "doc_ids": [ids], "stops": [np.cumsum(sizes, dtype=np.int32)], "tokens": [flat],
                "words": [list(places)], "counts": [np.bincount(flat[np.repeat(learned, sizes)], minlength=len(places))],
                "grams": [np.split(gram, ends)], "gram_counts": [np.split(n, ends)],
                "pairs": [pairs.astype(np.int32)], "pair_counts": [pair_counts[pairs]]})

        for batch in batches:
            for part in in_small_batches(iter([batch])):
                for doc_id, text, learn in zip(part["doc_id"], part["text"], part["learn"]):
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    tokens.append(np.array([places[w] for w in [*text.lower().split(), END]], np.int32))
                    learned.append(learn)
                    size += len(text)
                    if size >= BLOCK_BYTES:
                        full = block()
                        ids, tokens, learned, size = [], [], [], 0
                        places = defaultdict(count().__next__)
                        yield full
                        del full
        if ids:
            yield block()

    return blocks


def _gram_prices(blocks: DataFrame) -> DataFrame:
    """to_block, place and prices: the log10-probabilities of a block's grams in the part `place`."""
    pairs = np.zeros((256, 256))
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "pair_counts")).alias("p")).groupBy("p.pairs").agg(
        F.sum("p.pair_counts"))
    for pair, n in counts.collect():  # two bytes each, so 65,536 rows at most
        pairs[pair >> 8, pair & 255] = n

    def prices(own: pd.DataFrame) -> pd.DataFrame:
        gram, at = np.unique(np.concatenate(own["grams"].to_list()), return_inverse=True)
        n = np.bincount(at, np.concatenate(own["gram_counts"].to_list()))
        price = gram_prices(gram, n, pairs).astype(np.float32)[at]
        return pd.DataFrame({"to_block": own["block"], "place": own["part"],
                             "prices": np.split(price, own["grams"].str.len().cumsum()[:-1])})

    return blocks.select("block", F.posexplode(F.arrays_zip("grams", "gram_counts")).alias("part", "g")).select(
        "block", "part", "g.grams", "g.gram_counts").where(F.size("grams") > 0).groupBy("part").applyInPandas(
        prices, "to_block long, place int, prices array<float>")


def _text_scores(parts: int):
    """Scores of a block's texts from the counts of its words and the prices of its grams.

    base_score still lacks the division by all tokens. The block's first text tells as new_words for how
    many training words this block is the first user, so that these add up to all different words.
    """

    def scores(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids, stops, tokens, words = blocks.loc[0, ["doc_ids", "stops", "tokens", "words"]]
        starts = np.append(0, stops[:-1])
        known = answers["n"] > 0
        n = np.zeros(len(words), np.int64)
        n[answers["place"][known]] = answers["n"][known]
        price = np.concatenate(answers[~known].sort_values("place")["prices"].to_list())
        texts = np.split(tokens, starts[1:])
        gram, _ = _different_grams(_slices(words, texts), np.zeros(len(texts), bool), parts)
        places = pd.Index(gram)
        return pd.DataFrame({
            "doc_id": pd.array(list(ids), "Int64"), "n_tokens": stops - starts,
            "n_known": np.add.reduceat((n > 0).astype(np.int64)[tokens], starts),
            "base_score": np.add.reduceat(np.log10(n + 1)[tokens], starts),
            "score": np.concatenate([np.add.reduceat(price[places.get_indexer(own)].astype(float)[at], begin)
                                     for at, own, begin in _slices(words, texts)]),
            "new_words": np.where(np.arange(len(starts)) == 0, answers["is_first"].sum(), 0)})

    return scores


def text_grams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, and a space after each text, behind the ORDER bytes before it.

    A gram is one number with the predicted byte last; spaces stand before a text. The second
    array tells where each text's grams start.
    """
    data = np.frombuffer(b"".join([b" " * ORDER + t + b" " for t in texts]), np.uint8)
    grams = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        grams <<= 8
        grams |= data[k:k + len(grams)]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    between = np.cumsum(sizes + ORDER)[:-1, None] - np.arange(1, ORDER + 1)
    is_text = np.ones(len(grams), bool)
    is_text[between] = False
    return grams[is_text], np.cumsum(sizes) - sizes


def _part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part that prices each gram; grams with the same last LOCAL_ORDER bytes of context share one."""
    contexts = scramble(np.arange(1 << 8 * LOCAL_ORDER, dtype=np.uint64)) % np.uint64(parts)
    return contexts.astype(np.int64)[grams >> 8 & (1 << 8 * LOCAL_ORDER) - 1]


def _slices(words: np.ndarray, texts: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts, given as places of their words: the number of each byte's gram, the different
    grams so numbered, and where each text starts.

    Slices are made again where they are needed twice, as the numbers of a whole block take much memory.
    """
    part, size = [], 0
    for i, text in enumerate(texts, 1):
        part.append(b" ".join(words[text]))
        size += len(part[-1])
        if size >= SLICE_BYTES or i == len(texts):
            grams, starts = text_grams(part)
            yield *pd.factorize(grams), starts
            part, size = [], 0


def _different_grams(slices: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], learned: Sequence[bool],
                     parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The different grams of all slices, part by part and in order, and how often each occurs in learned texts.

    Slices repeat each other's grams, so they are added up whenever GRAMS_HELD have gathered.
    """
    learned_in, held = iter(learned), [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
    for at, own, starts in slices:
        teaches = np.repeat([next(learned_in) for _ in starts], np.diff(starts, append=len(at)))
        held.append((own, np.bincount(at, teaches).astype(np.int32)))
        if sum(len(gram) for gram, _ in held[1:]) >= GRAMS_HELD:
            held = [_added_up(held)]
    gram, n = _added_up(held)
    order = np.lexsort((gram, _part_of(gram, parts)))
    return gram[order], n[order]


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    gram, at = np.unique(np.concatenate([gram for gram, _ in held]), return_inverse=True)
    return gram, np.bincount(at, np.concatenate([n for _, n in held]), len(gram)).astype(np.int32)


def gram_prices(grams: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10-probabilities of different grams' last bytes.

    n counts the grams in training; all grams that share the last LOCAL_ORDER bytes of context
    are there. pairs counts each byte (column) after each byte (row) over the whole corpus.
    """
    price, is_open = np.zeros(len(grams)), np.ones(len(grams), bool)
    ruled_out = kinds_out = np.zeros(len(grams))
    above = None
    for order in range(ORDER, -1, -1):
        if order >= LOCAL_ORDER:
            keys, own = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(own, n)
            _, context = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.bincount(context, counts)[context][own], np.bincount(context, counts > 0)[context][own]
        elif order == 1:
            keys, own = np.arange(1 << 16), grams & 0xFFFF
            counts, context = pairs.ravel(), keys >> 8
            total, kinds = pairs.sum(1)[own >> 8], (pairs > 0).sum(1)[own >> 8]
        else:
            keys, own = np.arange(256), grams & 0xFF
            counts, context = pairs.sum(0), np.zeros(256, int)
            total, kinds = counts.sum(), (counts > 0).sum()
        if above:  # bytes seen after the longer context are ruled out here
            longer, seen, longer_context, longer_own = above
            here = counts[np.searchsorted(keys, longer & ((1 << 8 * (order + 1)) - 1))]
            ruled_out = np.bincount(longer_context, here * seen)[longer_context][longer_own]
        total, new_kinds = total - ruled_out, kinds - kinds_out
        found = is_open & (counts[own] > 0)
        passed = is_open & ~found & (total > 0)
        whole = np.maximum(total + new_kinds, 1)
        price[found] += np.log10((counts[own] / whole)[found])
        price[passed] += np.log10((new_kinds / whole)[passed])
        is_open &= ~found
        above, kinds_out = (keys, counts > 0, context, own), kinds
    price[is_open] -= np.log10(256 - kinds)
    return price
