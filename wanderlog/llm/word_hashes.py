"""Words and runs of words of many texts as 64-bit fingerprints, computed array-wise.

A word is a run of characters other than the space and the control characters 9 to 13.
A word's fingerprint sums its bytes' codes, each times a random weight of its place in the
word; a run's is a polynomial of its words' fingerprints. Both are modulo 2**64 and scrambled.
Equal words always have equal fingerprints; different ones collide with probability around 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20
BATCH_CHARS = 2 << 20

_byte = np.arange(256)
IS_SPACE = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
_powers: dict[int, np.ndarray] = {}
_weights = np.zeros(0, np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that makes every bit depend on all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


SAME = scramble((_byte + 1).astype(np.uint64))
LOWER = SAME[np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)]


def weights(n: int) -> np.ndarray:
    """Random numbers for the places 0 to n-1 of a word; the same in every process."""
    global _weights
    if len(_weights) < n:
        _weights = scramble(np.arange(1, max(n, 1 << 10) + 1, dtype=np.uint64) * np.uint64(BASE))
    return _weights[:n]


def word_hashes(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Fingerprints of the words of a text's byte codes; edges hold each word's start and stop, in turn."""
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, sizes = edges[0::2], np.diff(edges)[0::2]
    place = np.arange(edges[0], len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    # Places in the space after a word have no weight of their own: their sums are not used.
    table = weights(int(sizes.max()))
    products = codes[edges[0]:] * table.take(place, mode="clip")
    return scramble(np.add.reduceat(products, edges - edges[0])[0::2] + sizes.astype(np.uint64))


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprint of each values[start:stop], in time independent of its length."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    h = (sums[stops] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts]
    return scramble(h + (stops - starts).astype(np.uint64))


def in_small_batches(batches: Iterator[pd.DataFrame], text: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of Spark's batches in batches whose texts hold up to BATCH_CHARS characters, or one row."""
    for batch in batches:
        part = batch[text].str.len().fillna(0).cumsum().floordiv(BATCH_CHARS).to_numpy()
        cuts = np.flatnonzero(np.diff(part)) + 1
        for low, high in zip(np.append(0, cuts), np.append(cuts, len(batch))):
            yield batch[low:high].reset_index(drop=True)


def text_words(texts: Sequence[str | None], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, text by text, and where each text's words start (one more than texts).

    With `lower`, A to Z count as a to z. A null text has no words.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in _slices(texts):
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        space = IS_SPACE[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        hashes.append(word_hashes((LOWER if lower else SAME)[data], edges))
        limits = np.cumsum([len(p) + 1 for p in part])
        counts.append(np.diff(np.searchsorted(edges[0::2], limits), prepend=0))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _slices(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if part and size + len(data) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield part


def shingles(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's runs of `length` words, and where each text's runs start.

    A text with fewer words has one run, all its words; one without words has none.
    """
    n_words = np.diff(offsets)
    n_runs = np.where(n_words >= length, n_words - length + 1, np.minimum(n_words, 1))
    run_offsets = np.concatenate([[0], np.cumsum(n_runs)])
    shift = np.repeat(offsets[:-1] - run_offsets[:-1], n_runs)
    starts = np.arange(run_offsets[-1]) + shift
    stops = np.minimum(starts + length, np.repeat(offsets[1:], n_runs))
    return run_hashes(words, starts, stops), run_offsets
