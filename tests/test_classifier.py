import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wanderlog.functions import logistic
from wanderlog.operators import classifier as CL

# Titles and labels below are made up for the test.
ROWS = [
    ("s.example", "Python tips and tricks", "u1", ["Code"]),
    ("s.example", "python python snake", "u2", ["Code", "Animals"]),
    ("s.example", "Snake facts: the python", "u3", ["Animals"]),
    ("s.example", "Élan vital - café", "u4", ["Other"]),
    ("s.example", "a b c", "u5", ["Other", "Code"]),
    ("t.example", "only one", "v1", ["Solo"]),
]


def _labels(spark):
    rows = [(d, t, u, topics, "llm", datetime(2026, 1, 1)) for d, t, u, topics in ROWS]
    rows.append(("s.example", None, "u9", ["Code"], "llm", datetime(2026, 1, 1)))
    rows.append(("s.example", "x", "u8", [], "llm", datetime(2026, 1, 1)))
    rows.append(("s.example", "older", "u1", ["Zzz"], "llm", datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, "domain string, title string, url string, "
                                       "topics array<string>, label_source string, "
                                       "classified_at timestamp_ntz")


def _terms(title):
    tokens = re.findall(r"[^\W]{2,}", title.lower())
    tokens = [t for t in tokens]
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def test_training_examples_and_labels(spark):
    ex = {r.url: r for r in CL.training_examples(_labels(spark)).collect()}
    assert sorted(ex) == ["u1", "u2", "u3", "u4", "u5", "v1"]
    assert ex["u1"].topics == ["Code"]
    ind = CL.binarize_labels(CL.training_examples(_labels(spark)))
    got = {(r.url, r.label): (r.label_index, r.indicator) for r in ind.collect()}
    assert got[("u2", "Animals")] == (0, 1) and got[("u1", "Other")] == (2, 0)
    assert len(got) == 5 * 3 + 1


def test_tfidf_matches_brute_force(spark):
    ex = [(d, u, t) for d, t, u, _ in ROWS if d == "s.example"]
    feats = CL.tfidf_features(CL.training_examples(_labels(spark)))
    got = {(r.url, r.term): r.weight for r in feats.where("domain = 's.example'").collect()}
    n = len(ex)
    counts = {u: Counter(_terms(t)) for _, u, t in ex}
    df = Counter(term for c in counts.values() for term in c)
    for u, c in counts.items():
        raw = {term: k * (math.log((1 + n) / (1 + df[term])) + 1) for term, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for term, v in raw.items():
            assert abs(got[(u, term)] - v / norm) < 1e-9
    assert len(got) == sum(len(c) for c in counts.values())


def test_vocabulary_cap_keeps_most_frequent(spark):
    vocab = CL.vocabulary(CL.training_examples(_labels(spark)), max_terms=2)
    terms = sorted(r.term for r in vocab.where("domain = 's.example'").collect())
    assert terms == ["python", "snake"]


def test_solver_reaches_stationary_point():
    rng = np.random.default_rng(0)
    n, d = 60, 8
    dense = rng.normal(size=(n, d)) * (rng.random((n, d)) < 0.4)
    rows, cols = np.nonzero(dense)
    X = logistic.SparseDesign(rows, cols, dense[rows, cols], n, d)
    t = (rng.random(n) < 0.5).astype(float)
    w, b, gnorm = logistic.fit(X, t)
    z = dense @ w + b
    p = 1 / (1 + np.exp(-z))
    grad = np.concatenate([dense.T @ (p - t) + w, [np.sum(p - t)]])
    assert np.linalg.norm(grad) <= 1e-4 * n and gnorm <= 1e-4 * n


def test_train_predict_save_reload(spark, tmp_path):
    ex = CL.training_examples(_labels(spark))
    model = CL.train_topic_classifier(ex)
    weights = model.weights.collect()
    labels = {(r.domain, r.label) for r in weights}
    assert labels == {("s.example", "Animals"), ("s.example", "Code"), ("s.example", "Other")}
    entries = spark.createDataFrame(
        [("s.example", "n1", "python snake"), ("s.example", "n2", None), ("s.example", "n3", ""),
         ("t.example", "n4", "only")], "domain string, url string, title string")
    preds = {r.url: r.topics for r in CL.predict_topics(model, entries).collect()}
    assert sorted(preds) == ["n1", "n2", "n3"]
    assert preds["n2"] == ["None"] and preds["n3"] == ["None"]
    assert preds["n1"] == sorted(preds["n1"])
    path = str(tmp_path / "model")
    CL.save_classifier(model, path)
    again = {r.url: r.topics for r in CL.predict_topics(CL.load_classifier(spark, path),
                                                        entries).collect()}
    assert again == preds
    assert CL.train_missing(ex, CL.load_classifier(spark, path)).weights.count() == 0


def test_trained_models_are_stationary_on_stored_labels(spark, small_dir):
    from wanderlog.sources.tables import read_table

    ex = CL.training_examples(read_table(spark, small_dir, "classifications"))
    model = CL.train_topic_classifier(ex)
    feats = CL.tfidf_features(ex).toPandas()
    ind = CL.binarize_labels(ex).toPandas()
    weights = model.weights.toPandas()
    checked = 0
    for (domain, label), w in weights.groupby(["domain", "label"]):
        rows = ind[(ind.domain == domain) & (ind.label == label)].reset_index(drop=True)
        n = len(rows)
        row_of = {u: i for i, u in enumerate(rows.url)}
        coef = dict(zip(w.term, w.weight))
        b = coef.pop("")
        z = np.full(n, b)
        f = feats[feats.domain == domain]
        for u, term, x in zip(f.url, f.term, f.weight):
            z[row_of[u]] += coef[term] * x
        p = 1 / (1 + np.exp(-z))
        r = p - rows.indicator.to_numpy(dtype=float)
        grad_w = {t: c for t, c in coef.items()}
        for u, term, x in zip(f.url, f.term, f.weight):
            grad_w[term] += r[row_of[u]] * x
        norm = math.sqrt(sum(v * v for v in grad_w.values()) + r.sum() ** 2)
        assert norm <= 1e-4 * n, (domain, label, norm, n)
        checked += 1
    assert checked > 10


@pytest.mark.parametrize("stopped_at", ["labels", "weights", "complete"])
def test_a_stopped_save_leaves_nothing_behind(spark, tmp_path, monkeypatch, stopped_at):
    ex = CL.training_examples(_labels(spark))
    model = CL.train_topic_classifier(ex)
    path, append = str(tmp_path / "model"), CL.append_rows

    def stop(df, folder, **options):
        if folder.endswith(stopped_at):
            raise KeyboardInterrupt
        append(df, folder, **options)

    with monkeypatch.context() as m:
        m.setattr(CL, "append_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            CL.save_classifier(model, path)
    assert CL.load_classifier(spark, path).labels.count() == 0
    CL.save_classifier(model, path)
    again = CL.load_classifier(spark, path)
    assert again.vocab.count() == model.vocab.count()
    assert again.weights.count() == model.weights.count()


def test_features_of_a_large_site_are_spread(spark):
    """One site's URLs are weighed in many tasks, also if they arrive in one."""
    rows = [("s.example", f"u{i}", f"page number{i} of many", ["Code"] if i % 2 else ["Other"]) for i in range(400)]
    site = spark.createDataFrame(rows, "domain string, url string, title string, topics array<string>")
    site = site.repartition("domain")
    feats = CL.tfidf(site, CL.vocabulary(site), ["domain", "url"])
    sizes = feats.groupBy(F.spark_partition_id()).agg(F.count_distinct("url").alias("n")).collect()
    assert sum(r.n for r in sizes) == 400
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_fit_takes_and_returns_term_numbers():
    """Terms reach the fit as small numbers, not as texts; 0 stands for the intercept."""
    site = pd.DataFrame({
        "domain": "s.example", "topics": [["Code"], ["Other"], ["Code", "Other"]],
        "terms": [np.array([2, 7], np.int32), np.array([7], np.int32), np.zeros(0, np.int32)],
        "weights": [np.array([0.6, 0.8]), np.array([1.0]), np.zeros(0)]})
    fitted = logistic.fit_site(site)
    assert fitted["term_no"].dtype == np.int32
    assert [*zip(fitted["label"], fitted["term_no"])] == [(l, t) for l in ("Code", "Other") for t in (2, 7, 0)]
