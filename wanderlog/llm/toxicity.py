"""Toxicity scores from a gapped-subsequence string kernel.

Two strings are similar when they share subsequences of four characters; a match may
skip one character, which multiplies its weight by DECAY. Word ends count as
characters, and punctuation is dropped before matching. So "idiot", "idixot" and
"i.d.i.o.t" share most of their features.

Landmark words picked from labelled sentences span the Nystroem subspace of that
kernel, and a linear support vector machine is fitted in it. Because a match has a
bounded span, the kernel has an explicit finite feature map, so the fitted machine
folds into one weight per character quadruple: scoring a text costs one table look-up
per character and gap pattern, whatever the number of landmarks.

A document's words are scored one by one; its score comes from its highest-scoring
words, calibrated to a probability by logistic regression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.llm.batches import keep_batches_small

SYMBOLS = 48  # characters are folded into this many classes: white space, a to z, others
DECAY = 0.5
PATTERNS = [((1, 2, 3), 1.0), ((1, 2, 4), DECAY), ((1, 3, 4), DECAY), ((2, 3, 4), DECAY)]
TOP_WORDS = (1, 2, 4, 8)
CHUNK_CHARS = 1 << 20


@dataclass
class ToxicityModel:
    """Weight of each character quadruple, and the calibration of document features."""

    weights_of: np.ndarray
    calibration: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        z = (document_features(texts, self.weights_of) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(z @ self.calibration[:-1] + self.calibration[-1], -30, 30)))


def _symbol_table() -> np.ndarray:
    """Class of each code point below 65,536: 0 white space, 1 to 26 letters, -1 dropped."""
    table = np.arange(1 << 16) % (SYMBOLS - 27) + 27
    table[:128] = -1
    table[ord("0") : ord("9") + 1] = np.arange(10) + 27
    table[ord("a") : ord("z") + 1] = np.arange(26) + 1
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table.astype(np.int32)


SYMBOL_OF = _symbol_table()


def _symbols(text: str) -> np.ndarray:
    """Character classes of a text, lower-cased, with white space before and after."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    symbols = SYMBOL_OF[codes & 0xFFFF]
    return symbols[symbols >= 0]


def _matches(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """The quadruple starting at each character, as a code, for each way of skipping; its weight.

    A match ends with its word: past the word's end it holds white space only.
    """
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(4, np.int32)])
    for skips, weight in PATTERNS:
        code, inside = symbols, 1
        for skip in skips:
            symbol = padded[skip : skip + n] * inside
            code, inside = code * SYMBOLS + symbol, symbol != 0
        yield code, weight


def _word_starts(symbols: np.ndarray) -> np.ndarray:
    """Where each word's features begin: the white space before its first character."""
    return np.flatnonzero((symbols[:-1] == 0) & (symbols[1:] != 0))


def word_scores(text: str, weights_of: np.ndarray) -> np.ndarray:
    """The machine's value for each word of a text, in order."""
    symbols = _symbols(text)
    starts = _word_starts(symbols)
    if not len(starts):
        return np.zeros(0)
    value = np.zeros(len(symbols))
    for code, weight in _matches(symbols):
        value += weight * weights_of[code]
    length = np.diff(np.append(starts, len(symbols)))
    return np.add.reduceat(value, starts) / np.sqrt(length)


def document_features(texts: list[str | None], weights_of: np.ndarray) -> np.ndarray:
    """Means of each text's top word scores, and its mean word score; zeros without words.

    Long texts are scored in slices cut at white space, so memory stays bounded.
    """
    out = np.zeros((len(texts), len(TOP_WORDS) + 1))
    most = max(TOP_WORDS)
    for row, text in enumerate(texts):
        top, total, words = np.zeros(0), 0.0, 0
        for piece in _slices(text or ""):
            scores = word_scores(piece, weights_of)
            total, words = total + scores.sum(), words + len(scores)
            top = np.concatenate([top, scores])
            if len(top) > most:
                top = np.partition(top, -most)[-most:]
        if words:
            top = np.sort(np.concatenate([top, np.full(max(0, most - len(top)), min(0.0, top.min()))]))[::-1]
            out[row] = [*(top[:k].mean() for k in TOP_WORDS), total / words]
    return out


def _slices(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = text.rfind(" ", start, start + CHUNK_CHARS)
        cut = cut if cut > start else start + CHUNK_CHARS
        yield text[start:cut]
        start = cut
    yield text[start:]


def _landmarks(texts: list[str], labels: np.ndarray, n: int) -> list[str]:
    """The words whose presence differs most between the two classes of documents."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else clean).update(set(text.lower().split()))
    share = labels.mean()
    frequent = {w: (n, n + clean[w]) for w, n in toxic.items() if n > 1} | {
        w: (toxic[w], toxic[w] + n) for w, n in clean.items() if n > 4}
    lift = {w: (n - share * total) / np.sqrt(total + 1.0) for w, (n, total) in frequent.items()}
    ranked = sorted(lift, key=lambda w: (-lift[w], w))
    few = min(n, len(ranked))
    return ranked[: few * 3 // 4] + ranked[len(ranked) - (few - few * 3 // 4) :]


def _sentences(text: str, words: int = 12) -> list[str]:
    """A text cut at sentence ends, longer sentences at every twelfth word."""
    out = []
    for sentence in text.replace("\n", ". ").split(". "):
        tokens = sentence.split()
        out += [" ".join(tokens[i : i + words]) for i in range(0, len(tokens), words)]
    return out


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; y is +1 or -1."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(steps):
        margin = 1 - y * (x @ w)
        active = margin > 0
        xa, wa = x[active], weight[active]
        step = np.linalg.solve((xa * wa[:, None]).T @ xa + ridge, (xa * wa[:, None]).T @ y[active])
        if np.abs(step - w).max() < 1e-8:
            break
        w = step
    return w


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge @ w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(
    texts: list[str], labels: list[int], *, landmarks: int = 192, max_sentences: int = 30_000, seed: int = 7
) -> ToxicityModel:
    """Fit the machine on labelled texts; without both classes, scores are the toxic share."""
    y = np.asarray(labels, float)
    n_codes = SYMBOLS**4
    width = len(TOP_WORDS) + 1
    if not len(y) or y.min() == y.max() or not any(t.split() for t in texts):
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.01
        calibration = np.append(np.zeros(width), np.log(share / (1 - share)))
        return ToxicityModel(np.zeros(n_codes), calibration, np.zeros(width), np.ones(width))

    marks = _landmarks(texts, y, landmarks) or [max(texts, key=len)[:100]]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for mark in marks:
        symbols = _symbols(mark)
        codes = np.concatenate([code for code, _ in _matches(symbols)])
        values = np.repeat([weight for _, weight in _matches(symbols)], len(symbols))
        found.append((codes, values / np.sqrt(len(symbols))))
    used = np.unique(np.concatenate([codes for codes, _ in found]))
    row_of = np.full(n_codes, len(used), np.int32)  # the last row stays zero
    row_of[used] = np.arange(len(used))
    basis = np.zeros((len(used) + 1, len(marks)), np.float32)
    for column, (codes, values) in enumerate(found):
        np.add.at(basis[:, column], row_of[codes], values)
    gram = basis.T.astype(float) @ basis
    values, vectors = np.linalg.eigh(gram)
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])

    rng = np.random.default_rng(seed)
    sentences = [(s, label) for t, label in zip(texts, y) for s in _sentences(t)]
    if len(sentences) > max_sentences:
        sentences = [sentences[i] for i in rng.choice(len(sentences), max_sentences, replace=False)]
    kernel = np.zeros((len(sentences), len(marks)), np.float32)
    for row, (sentence, _) in enumerate(sentences):
        symbols = _symbols(sentence)
        for code, weight in _matches(symbols):
            rows = row_of[code]
            kernel[row] += weight * basis[rows[rows < len(used)]].sum(axis=0)
        kernel[row] /= np.sqrt(len(symbols))
    target = np.where(np.array([label for _, label in sentences]) > 0, 1.0, -1.0)
    balance = np.where(target > 0, 0.5 / (target > 0).mean(), 0.5 / (target < 0).mean())
    x = np.column_stack([kernel @ whiten, np.ones(len(kernel))])
    machine = _svm(x, target, balance, penalty=1.0)
    weights_of = np.zeros(n_codes, np.float32)
    weights_of[used] = (basis @ (whiten @ machine[:-1]))[:-1]

    features = document_features(texts, weights_of)
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    calibration = _logistic((features - centre) / spread, y, np.ones(len(y)))
    return ToxicityModel(weights_of, calibration, centre, spread)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 6_000, max_chars: int = 6_000
) -> tuple[list[str], list[int]]:
    """Texts and labels to fit on: at most max_rows labelled documents, picked by a hash of doc_id.

    docs has doc_id and text, labels has doc_id and toxic. Rows without a label or text, and
    texts over max_chars, are not used for fitting. Only the sample reaches Spark's driver.
    """
    keep_batches_small(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    picked = (
        labels.where("toxic IS NOT NULL")
        .select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    rows = (
        docs.join(F.broadcast(picked), docs["doc_id"] == picked["id"])
        .where(F.length(docs["text"]) <= max_chars)
        .select("id", docs["text"].alias("text"), "label")
        .toPandas()
        .sort_values("id")
    )
    return list(rows["text"]), list(rows["label"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; whole texts are scored, null as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below the threshold, columns unchanged."""
    return docs.where(toxicity(docs["text"], model) < threshold)
