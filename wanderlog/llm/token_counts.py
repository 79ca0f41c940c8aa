"""Exact token counts of whole texts, huge ones encoded in overlapping chunks.

A tokenizer needs memory in proportion to the text it encodes at once, so a long text
is cut into chunks that overlap. Neighbouring chunks are spliced at a boundary that
both encodings agree on: a run of equal tokens at equal offsets. In byte-pair encoding
a sequence of tokens is the encoding of its text if each pair of neighbours is, and
every pair of the spliced sequence occurs in one of the two encodings; so the splice is
exact. Where no such run lies in the overlap, the overlap is widened; if not even a whole
chunk has one, the text is encoded in one piece.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
AGREEING_TOKENS = 4


class ChunkedEncoder:
    """Counts the tokens of texts of any length with a sentencepiece model."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        size = self.processor.get_piece_size()
        # Characters that each token adds: of a character spelled in bytes, the first byte counts.
        self.chars = np.array([
            self._byte_chars(i) if self.processor.is_byte(i) else len(self.processor.id_to_piece(i))
            for i in range(size)
        ])

    def _byte_chars(self, token: int) -> int:
        byte = int(self.processor.id_to_piece(token)[1:-1], 16)
        return int(byte & 0xC0 != 0x80)

    def count(self, text: str) -> int:
        """Number of tokens of the whole text."""
        if len(text) <= self.chunk:
            return len(self.processor.encode(text))
        done = 0  # tokens that end at or before the current chunk's splice point
        start, stop = 0, self.chunk
        ids, ends = self._encode(text, start, stop)
        if ids is None:
            return len(self.processor.encode(text))
        while stop < len(text):
            overlap = self.overlap
            while True:
                following = max(start, stop - overlap)
                upto = min(len(text), stop + self.chunk)
                new_ids, new_ends = self._encode(text, following, upto)
                if new_ids is None or following == start:  # nothing agrees in the whole chunk
                    return len(self.processor.encode(text))
                splice = self._agree(ids, ends, new_ids, new_ends)
                if splice:
                    left, right = splice
                    done += left
                    ids, ends = new_ids[right:], new_ends[right:]
                    break
                overlap *= 4
            start, stop = following, upto
        return done + len(ids)

    def _encode(self, text: str, start: int, stop: int) -> tuple[np.ndarray | None, np.ndarray | None]:
        """Tokens of text[start:stop] and where each ends; None if they do not spell the text."""
        ids = np.array(self.processor.encode(text[start:stop]), np.int64)
        ends = start - 1 + np.cumsum(self.chars[ids])  # the model puts one white space before a text
        return (ids, ends) if len(ids) and ends[-1] == stop else (None, None)

    @staticmethod
    def _agree(ids, ends, new_ids, new_ends) -> tuple[int, int] | None:
        """Tokens to take from the old chunk and to drop from the new one, at the first agreement."""
        n = AGREEING_TOKENS
        old = np.flatnonzero(ends > new_ends[0])
        if len(old) < n:
            return None
        first = old[0]
        at = np.searchsorted(new_ends, ends[first:])
        at = np.minimum(at, len(new_ids) - 1)
        same = (new_ends[at] == ends[first:]) & (new_ids[at] == ids[first:])
        run = np.convolve(same, np.ones(n, int), "valid") == n
        steady = np.flatnonzero(run & (at[n - 1 :] - at[: len(at) - n + 1] == n - 1))
        if not len(steady):
            return None
        k = steady[0] + 1
        return int(first + k), int(at[k - 1] + 1)


@cache
def _encoder(model: bytes) -> ChunkedEncoder:
    return ChunkedEncoder(model)


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of each whole text under a sentencepiece model file; null counts as empty.

    No begin, end or other special tokens are added. The file is read once, here, and
    travels to the tasks with the function.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = _encoder(model)
        return texts.map(lambda t: encoder.count(t or ""))

    return count(text)
