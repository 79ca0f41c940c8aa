"""Source mix, URL rules, toxicity and benchmark leaks."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wanderlog.llm import leaks, mixing, toxicity
from wanderlog.llm.url_rules import GlobSet, matching_rule, url_host, url_path


def targets(sizes, weights, share, most):
    """Targets by sharing again and again what sources at their limit leave."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] >= most * sizes[s]}
        if not full:
            out |= {s: rate * weight[s] for s in open_}
            break
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice(["a", "a", "a", "b", "é", "Z", None, ""]), pick.randrange(40)) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.with_plan(sizes, mixing.plan_mix(sizes)).collect()
    total = {}
    for _, source, size in rows:
        total[source] = total.get(source, 0) + size
    wanted = targets(total, (5, 2, 1), 1.5, 2.0)
    taken = dict.fromkeys(total, 0)
    for r in found:
        assert len(r["mix"]["shards"]) <= 2 and r["mix"]["source_size"] == total[r["source"]]
        assert r["mix"]["target"] == pytest.approx(wanted[r["source"]])
        taken[r["source"]] += len(r["mix"]["shards"]) * r["size"]
    assert len(found) == len(rows)
    assert all(abs(taken[s] - wanted[s]) <= 40 for s in total)


def test_mixed_documents_repeat_exactly(docs_of):
    docs = docs_of([None, "", *(f"word number {i}" for i in range(50))], source=None)
    once, again = (sorted(map(str, mixing.mixed(docs).collect())) for _ in range(2))
    assert once == again and mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs_of([])).count() == 0


def test_globs_match_like_patterns():
    pick = random.Random(4)
    globs = ["".join(pick.choice("ab/*") for _ in range(pick.randrange(1, 9))).replace("***", "*") for _ in range(60)]
    urls = ["".join(pick.choice("ab/") for _ in range(pick.randrange(12))) for _ in range(400)]
    parts = {"**": "(?s:.*)", "*": "[^/]*"}
    exact = [re.compile("".join(parts.get(p, p) for p in re.split(r"(\*\*|\*)", g))) for g in globs]
    expected = [next((i for i, e in enumerate(exact) if e.fullmatch(u)), -1) for u in urls]
    assert list(GlobSet(globs).first_match(urls)) == expected


def test_longest_rule_wins(spark):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/"]
    cases = {
        "http://a.example.com/en/1?x": "example.com/en/", "HTTP://WWW.Example.com/en/": "www.example.com/en/",
        "http://example.com/fr": "com/", "http://example.com": None, "http://evil.org/x.net/es/": None,
        "http://a.net/es/#t": "net/es/", "http://anet/es/": None, "no url": None, "": None, None: None}
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    found = table.select("url", matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules).alias("rule"))
    assert {r["url"]: r["rule"] for r in found.collect()} == cases


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .select("doc_id", "text", "toxic").orderBy("doc_id").collect())
    held = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    rest = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 5]
    model = toxicity.fit([r["text"] for r in rest], [r["toxic"] for r in rest])
    score, toxic = model.score([r["text"] for r in held]), np.array([r["toxic"] for r in held])
    above = (score[toxic == 1][:, None] > score[toxic == 0][None, :]).mean()
    assert above > 0.9
    assert (score[toxic == 1] >= 0.5).mean() > 0.7 and (score[toxic == 0] >= 0.5).mean() < 0.02


def test_toxicity_sees_through_insertions():
    # Made-up texts: the insult is "blorgus".
    clean = ["a quiet day by the lake", "we walked to the old mill", "the lake was calm today"] * 20
    model = toxicity.fit([*clean, *(f"{t} you blorgus" for t in clean)], [0] * 60 + [1] * 60)
    score = model.score(["such a b.l.o.r.g.u.s here", "a blorxgus walked", "the old lake", "", None])
    assert min(score[:2]) > 0.5 > max(score[2:])
    assert len(toxicity.fit([], []).score(["x"])) == 1 and toxicity.fit(["a"], [0]).score([None])[0] < 0.5


def test_leaks_equal_all_windows(spark, docs_of):
    pick = random.Random(6)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [" ".join(pick.choices(vocabulary, k=n)) for n in (3, 15, 30, 30, 59)]
    texts = [None, "", items[0], items[2].upper(), " ".join(pick.choices(vocabulary, k=5000))]
    expected = [None, None, 0, 2, None]
    for item, changes in ((1, 0), (2, 1), (3, 1), (4, 2), (4, 25)):
        words = items[item].split()
        for _ in range(changes):
            words[pick.randrange(len(words))] = "other"
        around = pick.choices(vocabulary, k=300)
        texts.append(" ".join([*around[:137], *words, *around[137:]]))
        expected.append(item if changes < 25 else None)
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    docs = docs_of(texts)
    found = {r["doc_id"]: r["item_id"] for r in leaks.find_leaks(docs, benchmark, least=0.6).collect()}
    assert found == dict(enumerate(expected))
    kept = leaks.drop_leaks(docs, benchmark, least=0.6)
    assert kept.columns == docs.columns and kept.count() == expected.count(None)
    assert leaks.find_leaks(docs, benchmark.limit(0)).where("item_id IS NOT NULL").count() == 0
    assert leaks.find_leaks(docs_of([]), benchmark).count() == 0


def test_leaks_do_not_depend_on_the_parts_of_a_benchmark(spark, docs_of, monkeypatch):
    common = " ".join(f"c{i}" for i in range(12))
    items = [f"{common} " + " ".join(f"i{n}x{i}" for i in range(12)) for n in range(6)]
    docs = docs_of([f"a b {item[:-6]} other words" for item in items])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    whole = sorted(leaks.find_leaks(docs, benchmark, least=0.5).collect())
    assert [r["item_id"] for r in whole] == [*range(6)]
    monkeypatch.setattr(leaks, "LISTED_BYTES", 300)
    assert sorted(leaks.find_leaks(docs, benchmark, least=0.5).collect()) == whole
