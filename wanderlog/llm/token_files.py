"""Documents as token ids in Parquet files that allow selective reads.

Each row is one document: its id, its number of tokens and the list of token ids. Token
ids repeat, so they are dictionary-encoded and packed into few bits; ids and counts are
stored as deltas. Rows are in ascending doc_id order within and across files, and row
groups and pages are kept small, so the column and page indexes let a reader skip to the
documents it asks for, and a reader of counts never touches the tokens.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import Any

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from wanderlog.llm.batches import keep_batches_small
from wanderlog.llm.word_hashes import in_small_batches
from wanderlog.session import checkpointed

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
KNOWN = 300_000  # words, and pieces of words, that a Python worker remembers in each of two generations
BROADCAST_PARTS = 1_000_000
STORED = "doc_id long, part int, start long, n_tokens long, tokens array<int>"

# Latin letters and visible ASCII that lower-casing and composition leave single characters.
PLAIN = "!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0132-\u017e"


class Remembered(dict):
    """Results of a function by argument. Once KNOWN are held they become the older generation,
    and those not asked for again until the next change are forgotten."""

    def __init__(self, function: Callable[[Any], bytes]) -> None:
        self.function, self.older = function, {}

    def __missing__(self, key: Any) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= KNOWN:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts word by word, remembering the tokens of frequent words.

    This needs a tokenizer that lower-cases, splits words by a pattern and drops white space.
    Words of plain characters are split by that same pattern and go straight to the
    tokenizer's model; all others pass through the whole tokenizer. With any other kind of
    tokenizer, whole texts do.
    """

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words = Remembered(self._word)
        self.pieces = Remembered(self._piece)
        self.endings = Remembered(self._ending)
        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pattern = self._split_pattern(json.loads(definition))
        if self.pattern:
            # Words with the first character of a special token are left to the whole tokenizer.
            first = {re.escape(t.content[0]) for t in self.tokenizer.get_added_tokens_decoder().values()}
            self.plain = re.compile(f"(?:(?!{'|'.join(sorted(first)) or '(?!)'})[{PLAIN}])+")
            spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            # Signs that the pattern splits off where one ends a word.
            marks = {sign.encode() for sign in map(chr, range(33, 127))
                     if not sign.isalnum() and self.pattern.findall(f"ab{sign}") == ["ab", sign]}
            self.marks = b"".join(marks - {token[:1] for token in self.special})
            self.spelling = {code: spell(chr(code))[0][0] for code in range(0xC0, 0x180)}
            # Letters that the pattern never splits from each other.
            letters = [c for c in map(chr, range(33, 0x180)) if c.isalpha() and self.plain.fullmatch(c)]
            lower = "".join(letters).lower()
            self.letters = frozenset(letters if self.pattern.findall(lower) == [lower] else "")

    @staticmethod
    def _split_pattern(definition: dict) -> regex.Pattern | None:
        """The pattern of words' pieces, if the tokenizer is of the kind that needs no context."""
        steps = (definition.get("normalizer") or {}).get("normalizers", [])
        splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or len(splits) != 2:
            return None
        split, spelling = splits
        fits = (steps[1]["pattern"].get("Regex") == r"\s+" and split["type"] == "Split"
                and split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
                and spelling["type"] == "ByteLevel" and not spelling["add_prefix_space"]
                and not spelling["use_regex"] and not definition["model"].get("dropout"))
        return regex.compile(split["pattern"]["Regex"]) if fits else None

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.translate(self.spelling)
        return b"".join([self.codes[t.id] for t in self.model.tokenize(spelled)])

    def _ending(self, marks: bytes) -> bytes:
        """Tokens of the signs that follow a word's letters."""
        return b"".join([self.pieces[p] for p in self.pattern.findall(f"ab{marks.decode()}")[1:]])

    def _word(self, data: bytes) -> bytes:
        if data.isalpha():  # ASCII letters only, so one piece
            return self._piece(data.lower().decode())
        letters = data.rstrip(self.marks)
        if letters and (letters.isalpha() or self.letters.issuperset(letters.decode())):
            if len(letters) < len(data):
                return self.words[letters] + self.endings[data[len(letters):]]
            return self._piece(data.decode().lower())
        word = data.decode()
        if self.plain.fullmatch(word):
            return b"".join([self.pieces[p] for p in self.pattern.findall(word.lower())])
        return self._whole(word)

    def _lower(self, data: bytes) -> bytes:
        """The text with A to Z lower-cased, unless that could make a special token of plain text."""
        lower = data.lower()
        return data if any(token in lower for token in self.special) else lower

    def encode(self, texts: Sequence[str | None], end_id: int) -> list[np.ndarray]:
        """Token ids of each text, null as empty, followed by the end id."""
        end = np.array([end_id], "<u4").tobytes()
        if not self.pattern:
            return [np.frombuffer(self._whole(t or "") + end, "<i4") for t in texts]
        known = self.words.__getitem__
        # Bytes split at ASCII white space only.
        words = (self._lower((t or "").encode("utf-8", "replace")).split() for t in texts)
        return [np.frombuffer(b"".join(map(known, w)) + end, "<i4") for w in words]


@cache
def _encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int = 1) -> None:
    """Write the token ids of documents (doc_id, text) to a new folder in ascending doc_id order.

    Each text is encoded whole, null as empty, without special tokens, and the end id follows.
    Rows with one doc_id keep an order set by their text; a null doc_id comes first. `part` is
    the place of a row's file in the order and `start` the number of tokens before it there.
    """
    keep_batches_small(docs.sparkSession)
    with open(tokenizer_path, "rb") as f:
        definition = f.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in in_small_batches(batches):
            tokens = _encoder(definition).encode(list(batch["text"]), end_id)
            sizes = np.array([len(t) for t in tokens], np.int64)
            ends = written + np.cumsum(sizes)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "start": ends - sizes,
                                "n_tokens": sizes, "tokens": tokens})
            written = int(ends[-1]) if len(ends) else written

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(encode, STORED)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "snappy")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (tokens of all documents before it), n_tokens, tokens.

    The totals of the parts are summed first, from two small columns; only one row per part is
    ordered in one task.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = checkpointed(
        stored.groupBy(F.col("part").alias("in_part")).agg(F.sum("n_tokens").alias("n"))
        .select("in_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    if parts.count() <= BROADCAST_PARTS:
        parts = F.broadcast(parts)
    return stored.join(parts, F.col("part") == F.col("in_part")).select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "tokens")


def ids_crc32(tokens: Column) -> Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def checksum(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: zlib.crc32(np.asarray(ids).astype("<u4").tobytes()))

    return checksum(tokens)
