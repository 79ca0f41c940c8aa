"""Repeated lines and passages against plain versions that read all documents in order."""

import random
import re

import pytest

from wanderlog.llm.repeated_lines import without_repeated_lines
from wanderlog.llm.repeated_passages import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_lines(rows, least, long_words=50):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        gone = set()
        for length in range(1, least + 1):
            for at in range(len(lines) - length + 1):
                run = tuple(lines[at : at + length])
                if run in seen and (length == least or len(WORD.findall(" ".join(run))) > long_words):
                    gone.update(range(at, at + length))
                seen.add(run)
        kept = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        out[doc] = (None if text is None else kept, len(lines), len(gone))
    return out


def plain_words(rows, length=13):
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    first, removed = {}, {}
    for doc, own in sorted(words.items()):
        runs = [tuple(own[at : at + length]) for at in range(len(own) - length + 1)]
        removed[doc] = {i for at, run in enumerate(runs) if first.setdefault(run, doc) < doc
                        for i in range(at, at + length)}
    return {doc: (" ".join(w for i, w in enumerate(own) if i not in removed[doc]), len(own), len(removed[doc]))
            for doc, own in words.items()}


def results(df, total):
    return {r["doc_id"]: (r["text"], r[total], r["n_removed"]) for r in df.collect()}


@pytest.fixture(scope="module")
def shifted():
    """Made-up texts that share passages of 12 to 30 words at all kinds of shifts."""
    pick = random.Random(3)
    passage = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n\t ", "one", "x " * 300]
    for length in range(12, 31):
        for _ in range(3):
            low = pick.randrange(60 - length)
            before = [f"b{pick.random()}" for _ in range(pick.randrange(9))]
            texts.append(pick.choice([" ", "\n"]).join([*before, *passage[low : low + length], "end"]))
    return [*texts, texts[-1]]


def test_passages_on_odd_documents(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert results(without_repeated_passages(odd_docs), "n_words") == plain_words(rows)


def test_passages_at_every_shift(docs_of, shifted):
    found = without_repeated_passages(docs_of(shifted))
    assert {"source", "mix", "size"} <= set(found.columns)
    assert results(found, "n_words") == plain_words(list(enumerate(shifted)))


def test_passages_of_empty_table_and_short_window(docs_of):
    assert without_repeated_passages(docs_of([])).count() == 0
    with pytest.raises(ValueError):
        without_repeated_passages(docs_of(["a"]), window=12)


@pytest.mark.parametrize("length", [1, 2, 3, 5])
def test_lines_of_any_run_length(docs_of, length):
    pick = random.Random(length)
    texts = ["\n".join(pick.choice("abcd") for _ in range(pick.randrange(1, 12))) for _ in range(40)]
    texts += [None, "", "\n\n", texts[0]]
    found = without_repeated_lines(docs_of(texts), least_lines=length)
    assert results(found, "n_lines") == plain_lines(list(enumerate(texts)), length)


def test_long_passages_on_few_lines(docs_of):
    long, half = " ".join(f"w{i}" for i in range(51)), " ".join(f"h{i}" for i in range(26))
    texts = [long, f"a\n{long}\nb", f"{half}\n{half} x", f"{half}\n{half} x", f"c\n{half}", long[:-4], long[:-4]]
    found = results(without_repeated_lines(docs_of(texts)), "n_lines")
    assert [found[i][0] for i in range(7)] == [long, "a\nb", texts[2], "", texts[4], long[:-4], long[:-4]]


@pytest.mark.parametrize("length", [2, 3, 5])
def test_few_lines_with_many_words(docs_of, length):
    pick = random.Random(length)
    texts = ["\n".join(pick.choice(["a", "b b", "c c c", ""]) for _ in range(pick.randrange(1, 9))) for _ in range(40)]
    found = without_repeated_lines(docs_of(texts), least_lines=length, long_words=4)
    assert results(found, "n_lines") == plain_lines(list(enumerate(texts)), length, 4)


def test_lines_on_odd_documents(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert results(without_repeated_lines(odd_docs), "n_lines") == plain_lines(rows, 3)


def test_lines_of_empty_table(docs_of):
    assert without_repeated_lines(docs_of([])).count() == 0


def test_long_words_of_two_letters_differ(docs_of):
    """Words whose letters follow the Thue-Morse pattern, which defeats plain polynomials modulo 2**64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    rest = [f"w{i}" for i in range(12)]
    found = without_repeated_passages(docs_of([" ".join([w, *rest]) for w in (word, other, word)]))
    assert {r["doc_id"]: r["n_removed"] for r in found.collect()} == {0: 0, 1: 0, 2: 13}
