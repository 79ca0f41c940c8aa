"""Near-copies of texts and vectors against comparisons of all pairs."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from wanderlog.llm.components import connected_components
from wanderlog.llm.similar_sets import Similarity, first_of_similar, similar_groups
from wanderlog.llm.similar_vectors import RECALL, _audit, similar_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def plain_groups(rows, words, percent):
    sets = {}
    for doc, text in rows:
        own = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    of = groups(sets, links)
    return {doc: (len(s), of[doc]) for doc, s in sets.items()}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts of many lengths with one to many words changed, chained copies among them."""
    pick = random.Random(5)
    texts = [None, "", " ", "one", "One", "one two", "a b c", "a b c d"]
    for length in (5, 8, 9, 10, 12, 20, 60, 150):
        base = [f"t{pick.randrange(10**6)}" for _ in range(length)]
        for changes in (0, 0, 1, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[pick.randrange(length)] = f"n{pick.randrange(10**6)}"
            texts.append(" ".join(copy))
            if changes == 2:
                base = copy
    return texts


@pytest.mark.parametrize(("words", "percent"), [(1, 80), (3, 90), (5, 80), (2, 60), (3, 100)])
def test_text_groups_equal_all_pairs(docs_of, copies, words, percent):
    found = similar_groups(docs_of(copies), words=words, percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == plain_groups(list(enumerate(copies)), words, percent)


def test_first_of_each_group_stays(docs_of, copies):
    docs = docs_of(copies)
    kept = first_of_similar(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        d for d, (_, first) in plain_groups(list(enumerate(copies)), 5, 80).items() if d == first}


def test_text_groups_of_empty_table(docs_of):
    assert similar_groups(docs_of([])).count() == 0
    assert first_of_similar(docs_of([])).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_prefixes_always_meet(percent):
    like = Similarity(percent)
    for n in range(1, 400):
        for m in like.partners(n):
            missing = n - like.shared(n, m)
            assert like.first_prefix(n) == n or like.first_prefix(n) - missing >= like.spare(like.partners(n)[0])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_vector_groups_equal_all_pairs(spark, odd_dir):
    pick = np.random.default_rng(2)
    centre = pick.standard_normal(64)
    close = [[float(x) for x in centre + pick.standard_normal(64) * s] for s in (0.05, 0.1, 0.2, 0.3) for _ in range(15)]
    bad = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64]
    odd = [(r["vec_id"], r["embedding"], r["label"])
           for r in spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect()]
    rows = odd + [(10_000 + i, v, i % 2 or None if i % 7 == 0 else 1) for i, v in enumerate([*close, close[1], *bad])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(r) for r in table.collect()]

    def fine(v, label):
        return label is not None and bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if fine(v, label)}
    label_of = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in combinations(units, 2) if label_of[a] == label_of[b] and units[a] @ units[b] >= 0.93]
    degree = {i: 0 for i, _, _ in rows}
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    of = groups(degree, links)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(table).collect()}
    assert found == {i: (degree[i], of[i], of[i] == i) for i in degree}


def test_links_between_groups_larger_than_any_list(spark):
    pick = np.random.default_rng(4)
    first, second, *_ = np.linalg.qr(pick.standard_normal((512, 2)))[0].T
    centres = np.repeat([first, 0.97 * first + np.sqrt(1 - 0.97**2) * second], 80, axis=0)
    close = centres + pick.standard_normal(centres.shape) * 0.1 / np.sqrt(512)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(close)]
    close /= np.linalg.norm(close, axis=1, keepdims=True)
    degree = (close @ close.T >= 0.93).sum(axis=1) - 1
    assert degree.min() > 80
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (n, 0) for i, n in enumerate(degree)}


def test_large_group_does_not_hide_missed_pairs(spark):
    pick = np.random.default_rng(6)
    centres = np.concatenate([np.repeat(pick.standard_normal((1, 64)), 200, axis=0),
                              np.repeat(pick.standard_normal((20, 64)), 2, axis=0)])
    close = centres + 0.05 * pick.standard_normal(centres.shape)
    vectors = spark.createDataFrame([(i, 1, [float(x) for x in v]) for i, v in enumerate(close)],
                                    "node long, label int, embedding array<double>")
    missed = spark.createDataFrame([(i, 0 if i < 200 else i) for i in range(240)], "node long, component long")
    assert _audit(vectors, missed, 0.93) == {"large groups": 1, "other vectors": 0}
    found = spark.createDataFrame([(i, 0 if i < 200 else i // 2 * 2) for i in range(240)], "node long, component long")
    assert min(_audit(vectors, found, 0.93).values()) >= RECALL


def test_vectors_of_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors(table).count() == 0
