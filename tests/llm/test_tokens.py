"""Token counts and token files against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wanderlog.llm.token_counts import ChunkedEncoder, token_count
from wanderlog.llm.token_files import WordEncoder, ids_crc32, read_token_files, write_token_files

PIECES = ["aaaa", " " * 9, "\n\n", "é", "日本語", "🙂", "<s>", "▁", "\x00", "the ", "Th", "====", "\t", "ab" * 30]


@pytest.fixture(scope="module")
def counting(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoding(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_chunks_count_like_whole_texts(counting):
    with open(counting, "rb") as f:
        model = f.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    chunked, pick = ChunkedEncoder(model, chunk=60, overlap=8), random.Random(0)
    for _ in range(500):
        text = "".join(pick.choice(PIECES) for _ in range(pick.randrange(60)))
        assert chunked.count(text) == len(whole.encode(text))


def test_counts_of_null_empty_and_long_texts(docs_of, counting):
    texts = [None, "", "a word", "Some words, and more. " * 10_000]
    found = docs_of(texts).select("doc_id", token_count(F.col("text"), counting)).collect()
    whole = sentencepiece.SentencePieceProcessor(model_file=counting)
    assert {r[0]: r[1] for r in found} == {i: len(whole.encode(t or "")) for i, t in enumerate(texts)}


def test_words_encode_like_whole_texts(encoding):
    with open(encoding, "rb") as f:
        definition = f.read()
    whole, by_word, pick = Tokenizer.from_buffer(definition), WordEncoder(definition), random.Random(1)
    letters = [*"abcXYZ's 019.,!?<|>_-éÉß×÷ĿŉſİıŁ 　́\u0085日🙂\x1c\x00\tºς", "<|endoftext|>", "'re", "don't"]
    texts = ["".join(pick.choice(letters) for _ in range(pick.randrange(15))) for _ in range(3000)]
    for text, ids in zip(texts, by_word.encode(texts, 1)):
        assert list(ids) == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_words_with_signs_behind_them_are_encoded_once(encoding):
    """The signs are taken off first, so only they are split by the tokenizer's pattern."""
    with open(encoding, "rb") as f:
        definition = f.read()
    text, by_word = "été été, Été!! word&&& word.", WordEncoder(definition)
    ids, = by_word.encode([text], 1)
    assert list(ids) == [*Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids, 1]
    assert set(by_word.pieces) == {",", "!!", "&&&", "."}


def test_token_files_give_back_every_document(spark, odd_docs, encoding, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, encoding)
    stored = read_token_files(spark, path).withColumn("crc", ids_crc32(F.col("tokens"))).orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    whole, start = Tokenizer.from_file(encoding), 0
    assert [r["doc_id"] for r in stored] == sorted(texts)
    for row in stored:
        ids = [*whole.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], row["tokens"]) == (start, len(ids), ids)
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_empty_table(spark, docs_of, encoding, tmp_path):
    path = str(tmp_path / "none")
    write_token_files(docs_of([]), path, encoding)
    assert read_token_files(spark, path).count() == 0
