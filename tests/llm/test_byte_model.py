"""The byte model against a plain implementation that keeps every context in a dictionary."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wanderlog.llm import byte_model
from wanderlog.llm.byte_model import ORDER, score_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


class PlainModel:
    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in tokens(t))
        self.after = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for order in range(ORDER + 1):
                    self.after[context[len(context) - order:]][byte] += 1

    def steps(self, text):
        data = b" " * ORDER + b" ".join(tokens(text)) + b" "
        return [(data[i - ORDER:i], data[i]) for i in range(ORDER, len(data))]

    def probability(self, context, byte):
        p, out = 1.0, set()
        for order in range(len(context), -1, -1):
            left = {b: n for b, n in self.after.get(context[len(context) - order:], {}).items() if b not in out}
            whole = sum(left.values()) + len(left)
            if byte in left:
                return p * left[byte] / whole
            if left:
                p *= len(left) / whole
            out |= left.keys()
        return p / (256 - len(out))

    def scores(self, text):
        score = sum(math.log10(self.probability(*step)) for step in self.steps(text))
        base = sum(math.log10((self.words[w] + 1) / (self.words.total() + len(self.words) + 1)) for w in tokens(text))
        known = sum(w in self.words for w in tokens(text))
        return len(tokens(text)), known, self.words.total(), pytest.approx(base), pytest.approx(score)


def some_texts():
    rng = random.Random(3)
    words = ["the", "them", "then", "Other", "otter", "été", "x", "unseen", "あい", "ether"]
    texts = [" ".join(rng.choices(words[: rng.randint(2, 10)], k=rng.randint(1, 30))) for _ in range(40)]
    return [*texts, texts[0], None, "", " \n", "w" * 5000, "the\x00n\tTHE"]


@pytest.mark.parametrize("n_blocks", [1, 5])
def test_equals_plain_model(spark, docs_of, monkeypatch, n_blocks):
    """Every byte is predicted from the bytes before it, in known words and across words too."""
    monkeypatch.setattr(byte_model, "PART_BYTES", 1_000)
    texts = some_texts()
    found = score_texts(docs_of(texts).repartition(n_blocks), F.col("doc_id") % 3 != 0).collect()
    plain = PlainModel([t for i, t in enumerate(texts) if i % 3])
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for doc_id, *scores in found:
        assert tuple(scores) == plain.scores(texts[doc_id])


def test_probabilities_add_up():
    plain = PlainModel(some_texts())
    for context in (b"     ", b"   th", b"other", b"zzzzz"):
        assert sum(plain.probability(context, b) for b in range(256)) == pytest.approx(1)


def test_grams_of_a_block_take_little_memory():
    """A block's slices repeat each other's grams; held all at once they would take 80 MB here."""
    same = np.arange(100_000)
    slices = ((same, same, np.zeros(1, int)) for _ in range(100))
    tracemalloc.start()
    gram, n = byte_model._different_grams(slices, [True] * 99 + [False], 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sorted(gram) == list(same) and set(n) == {99}
    assert peak < 40e6


def test_without_training_texts_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "ab"), (4, None), (4, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r[0] or 0, r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows) == [
        (0, 2, 0, 0, 0), (4, 1, 0, 0, 0), (4, 1, 0, 0, 0)]
    assert {round(r["score"] / math.log10(1 / 256)) for r in rows} == {2 + 3, 2}
    assert score_texts(docs.where("false"), F.lit(True)).collect() == []


def test_unseen_texts_resemble_their_language(spark, odd_docs):
    """On texts held out from training, likely letter sequences score better than the same letters reversed."""
    docs = odd_docs.where("lang = 'en' and length(text) > 200").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    both = docs.unionByName(docs.where(held).select((-F.col("doc_id") - 1).alias("doc_id"), F.reverse("text").alias("text")))
    score = {r["doc_id"]: r["score"] for r in score_texts(both, ~held & (F.col("doc_id") >= 0)).collect()}
    unseen = [i for i in score if i >= 0 and zlib.crc32(str(i).encode()) % 7 == 2]
    assert len(unseen) > 10 and all(score[i] > score[-i - 1] for i in unseen)


def test_scores_beat_word_shares_on_unseen_texts(spark, data_root):
    """The model tells more about held-out documents than the words' shares alone."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held).where(held)
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
