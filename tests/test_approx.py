import math
import os

import pandas as pd
import pytest

from wanderlog import jobs
from wanderlog.operators.fact import approx_url_count_per_domain


def _exact_quantile(values, q):
    v = sorted(values)
    k = max(1, math.ceil(q * len(v) - 1e-9))
    return v[k - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_gap_quantiles_within_one_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.domain: r for r in jobs.approx_gap_quantiles(spark, folder).collect()}
    gaps = jobs.visit_gaps(spark, folder).toPandas()
    hist = pd.read_parquet(os.path.join(folder, "raw_history.parquet"), columns=["id", "url", "domain"])
    df = hist.merge(gaps, on="id")
    df = df[df.url.notna() & df.seconds_since_last_visit.notna()]
    assert len(got) == df.domain.nunique(dropna=False)
    for domain, g in df.groupby("domain", dropna=False):
        r = got[None if pd.isna(domain) else domain]
        values = g.seconds_since_last_visit.astype(int).tolist()
        assert r.n_gaps == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = _exact_quantile(values, q)
            assert (est == exact) if exact == 0 else abs(est - exact) <= 0.01 * abs(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_url_counts_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.domain: r.approx_urls for r in jobs.approx_url_count_per_domain(spark, folder).collect()}
    hist = pd.read_parquet(os.path.join(folder, "raw_history.parquet"), columns=["url", "domain"])
    exact = hist[hist.domain.notna()].groupby("domain").url.nunique()
    assert set(got) == set(exact.index)
    for domain, n in exact.items():
        assert abs(got[domain] - n) <= 0.05 * n


def test_url_count_of_a_large_site_is_an_estimate_within_bounds(spark):
    visits = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'small.example', 'large.example') AS domain",
        "if(id % 3 = 0, 'u' || id % 30, 'u' || id % 150000) AS url")
    got = {r.domain: r.approx_urls for r in approx_url_count_per_domain(visits).collect()}
    assert got["small.example"] == pytest.approx(10, rel=0.05)
    assert got["large.example"] == pytest.approx(100_000, rel=0.03)


def test_revisit_intervals_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.domain: r for r in jobs.revisit_intervals(spark, folder).collect()}
    h = pd.read_parquet(os.path.join(folder, "raw_history.parquet"),
                        columns=["id", "datetime", "url", "domain"])
    h = h[h.url.notna()].copy()
    seconds = (h.datetime - pd.Timestamp("1970-01-01")).dt.total_seconds()
    h["s"] = seconds.apply(lambda x: math.floor(x) if pd.notna(x) else None)
    h = h.sort_values(["url", "datetime", "id"], na_position="last")
    h["prev_s"] = h.groupby("url").s.shift(1)
    gaps = h[h.s.notna() & h.prev_s.notna()]
    expect = {(None if pd.isna(d) else d): (g.s - g.prev_s).astype(int).tolist()
              for d, g in gaps.groupby("domain", dropna=False)}
    assert set(got) == set(expect)
    for domain, values in expect.items():
        r = got[domain]
        assert r.n_revisits == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = _exact_quantile(values, q)
            assert (est == exact) if exact == 0 else abs(est - exact) <= 0.01 * abs(exact)
