import datetime as dt
import json
import re
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from wanderlog.operators import labelling as LB
from wanderlog.plans import labelling as PL
from wanderlog.sources.tables import read_table

# Python workers cannot import this test module; ship the model's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_model():
    """A made-up model for the test: labels every page 'Misc', names one topic
    per discovery batch and keeps the first refined names."""
    def answer(prompt):
        if "PAGES (JSON list" in prompt:
            pages = json.loads(prompt.split("PAGES (JSON list of title and url):\n", 1)[1])
            return json.dumps({p["url"]: {"classes": ["Misc"]} for p in pages})
        if "VISITS (JSON list" in prompt:
            n = len(re.findall(r'"url"', prompt))
            return json.dumps({f"Topic{n % 7}": {"description": "d", "example_titles": []}})
        return json.dumps({"Broad": {"description": "b"}, "Wide": {}, "Large": {}})
    return answer


def test_classify_rerun_stores_each_url_once(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, "raw_history")
    sites = read_table(spark, odd_dir, "topic_domains")
    stores = PL.LabellingStores.under(str(tmp_path))
    stores.seed(read_table(spark, odd_dir, "topics"), read_table(spark, odd_dir, "classifications"),
                read_table(spark, odd_dir, "llm_calls"))
    pending = LB.pending_entries(history, stores.read(spark, "classifications"), sites) \
        .select("domain", "url").collect()
    start = PL.run_time()
    run = dict(history=history, sites=sites, stores=stores, llm=fake_model, wave_batches=3)
    first = PL.classify_history(spark, max_waves=1, **run).count()
    assert 0 < first < len(pending)
    PL.classify_history(spark, **run)
    calls = stores.read(spark, "calls").count()
    assert PL.classify_history(spark, **run).count() == 0
    assert stores.read(spark, "calls").count() == calls
    added = stores.read(spark, "classifications").where(F.col("classified_at") >= F.lit(start))
    counts = added.groupBy("domain", "url").count()
    assert counts.where("count > 1").count() == 0
    assert sorted(map(tuple, counts.select("domain", "url").collect())) == \
        sorted(map(tuple, pending))


def test_discover_then_refine(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, "raw_history")
    sites = read_table(spark, odd_dir, "topic_domains")
    stores = PL.LabellingStores.under(str(tmp_path))
    empty = read_table(spark, odd_dir, "topics").limit(0)
    stores.seed(empty, read_table(spark, odd_dir, "classifications"),
                read_table(spark, odd_dir, "llm_calls").limit(0))
    new = PL.discover_topics(spark, history, sites, stores, fake_model)
    assert new.count() > 0
    assert PL.discover_topics(spark, history, sites, stores, fake_model).count() == 0
    refined = PL.refine_topics(spark, history, sites, stores, fake_model)
    assert {r.topic_name for r in refined.collect()} == {"Broad", "Wide", "Large"}
    assert PL.refine_topics(spark, history, sites, stores, fake_model).count() == 0


def failing_model():
    """A made-up model for the test: fails on batches that hold a URL with a 7."""
    def answer(prompt):
        pages = json.loads(prompt.split("PAGES (JSON list of title and url):\n", 1)[1])
        if any("7" in p["url"] for p in pages):
            raise TimeoutError("no reply")
        return json.dumps({p["url"]: {"classes": ["Misc"]} for p in pages})
    return answer


def test_a_run_stopped_before_storing_resumes_with_other_waves_and_visits(spark, tmp_path, monkeypatch):
    # Visits of a made-up site.
    visits = [(k, dt.datetime(2026, 1, 1, 0, k), f"Page {k}", f"https://s.example/{k}", "s.example")
              for k in range(1, 17)]
    columns = "id long, datetime timestamp_ntz, title string, url string, domain string"
    history = spark.createDataFrame(visits[1:], columns)
    sites = spark.createDataFrame(
        [("s.example", 4, 100, None)],
        "domain string, classify_batch int, llm_limit int, scrolling_patterns array<string>")
    stores = PL.LabellingStores.under(str(tmp_path))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(PL.ST, "append_classifications", stop)
        with pytest.raises(KeyboardInterrupt):
            PL.classify_history(spark, history, sites, stores, failing_model, wave_batches=2)
    assert stores.read(spark, "calls").count() == 2
    more = spark.createDataFrame(visits, columns)
    run = dict(history=more, sites=sites, stores=stores, llm=fake_model, wave_batches=3)
    PL.classify_history(spark, **run)
    labels = stores.read(spark, "classifications").collect()
    assert sorted(r.url for r in labels) == sorted(v[3] for v in visits)
    assert all(r.topics == ["Misc"] for r in labels)
    assert PL.classify_history(spark, **run).count() == 0
