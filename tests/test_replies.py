from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wanderlog.operators import labelling as LB
from wanderlog.operators import replies as RP
from wanderlog.sources.tables import LLM_CALLS

# Model replies below are made up for the test, with the usual formatting faults.
CASES = [
    ('{"u": {"classes": ["A", "B"]}}', ["A", "B"]),
    ('Here you go:\n```json\n{"u": {"classes": ["A", "B"]}}\n```', ["A", "B"]),
    ("{'u': {'classes': ['A',],},}", ["A"]),
    ('{"u": {"classes": []}}', ["None"]),
    ('{"u": {}}', ["None"]),
    ('{"u": {"classes": ["Scrolling"]}}', ["Scrolling"]),
    ('{"other": {"classes": ["A"]}}', []),
    ("no braces here", []),
    ('{"u": {"classes": ["A"]', []),
    ('{"u": {"classes": ["A"]}} and {"v": {}}', ["A"]),
    ('{"u": {"classes": ["x"]}, "u": {"classes": ["y", 3]}}', ["y"]),
    ('{"u": nonsense, "v": {"classes": ["A"]}}', ["None"]),
]


def _calls(spark, reply, batch=1):
    row = (batch, "s.example", "assign", batch, [("t", "u")], reply, None, datetime(2026, 1, 1))
    return spark.createDataFrame([row], LLM_CALLS)


@pytest.mark.parametrize("reply,topics", CASES)
def test_merge_assignments(spark, reply, topics):
    got = RP.merge_assignments(_calls(spark, reply)).collect()
    assert [r.topics for r in got] == [topics]


def test_tag_scrolling_and_latest_call(spark):
    calls = _calls(spark, '{"u": {"classes": []}}').unionByName(
        spark.createDataFrame([(9, "s.example", "assign", 1, [("t", "u")], None, "timeout",
                                datetime(2026, 2, 1))], LLM_CALLS))
    sites = spark.createDataFrame([("s.example", ["u"])], "domain string, scrolling_patterns array<string>")
    got = RP.tag_scrolling(RP.merge_assignments(calls), sites).first()
    assert got.topics == ["None", "Scrolling"]


def test_extract_json_objects(spark):
    rows = RP.extract_json_objects(_calls(spark, "{'a': 1, 'b': {'c': [1,]}, 'a': 2}")).collect()
    assert {r.key: r.value for r in rows} == {"a": "2", "b": '{"c":[1]}'}
    bad = RP.extract_json_objects(_calls(spark, "nothing")).collect()
    assert len(bad) == 1 and bad[0].key is None and bad[0].error


@pytest.mark.parametrize("reply,expected", [
    ('{"a": 1, "b": nonsense, "c": {"x": [1, {"y": "}"}]}}',
     {"a": "1", "b": None, "c": '{"x":[1,{"y":"}"}]}'}),
    ("Sure: {'u': {'classes': ['A',]}, 'v': {'classes': [B]}} thanks",
     {"u": '{"classes":["A"]}', "v": None}),
    ('{"k": 1, "k": oops}', {"k": None}),
    ('{bare: 1}', None),
    ('{is} and then {"u": 1}', None),
    ('{"a": 1, "b": nonsense', None),
])
def test_unreadable_values_are_null_alone(spark, reply, expected):
    rows = RP.extract_json_objects(_calls(spark, reply)).collect()
    if expected is None:
        assert len(rows) == 1 and rows[0].key is None and rows[0].error
    else:
        assert {r.key: r.value for r in rows} == expected
        assert all(r.error is None for r in rows)


@pytest.mark.parametrize("done,pending,to_llm", [(0, 29, 12), (9, 29, 4), (10, 29, 0), (0, 6, 6)])
def test_route_by_budget(spark, done, pending, to_llm):
    history = spark.createDataFrame(
        [(i, "s.example", f"t{i}", f"https://s.example/{i}") for i in range(1, pending + 1)],
        "id bigint, domain string, title string, url string")
    labelled = spark.createDataFrame(
        [("s.example", "x", f"https://s.example/done{i}", ["A"], "llm", datetime(2026, 1, 1))
         for i in range(done)],
        "domain string, title string, url string, topics array<string>, label_source string, "
        "classified_at timestamp_ntz")
    sites = spark.createDataFrame([("s.example", [], 10, 4, 1000, None)],
                                  "domain string, scrolling_patterns array<string>, llm_limit bigint, "
                                  "classify_batch int, discovery_batch int, sample_limit bigint")
    routed = LB.route_by_budget(history, labelled, sites)
    assert routed.where(F.col("route") == "llm").count() == to_llm
    assert routed.count() == pending


def test_topic_catalog_styles(spark):
    topics = spark.createDataFrame(
        [("s.example", "refined", None, "B", None), ("s.example", "refined", None, "A", "first"),
         ("s.example", "discovered", 1, "Z", "skip")],
        "domain string, stage string, batch_id bigint, topic_name string, description string")
    js = LB.topic_catalog(topics).first()
    assert js.n_topics == 2
    assert js.catalog == '[{"name":"A","description":"first"},{"name":"B","description":null}]'
    assert LB.topic_catalog(topics, "numbered").first().catalog == "1. A\n   first\n\n2. B\n   "


def test_deep_values_survive_beside_an_unreadable_one(spark):
    deep = "[" * 50 + '"x, }"' + "]" * 50
    reply = '{"a": 1, "bad": oops, "d": %s, "e": {"k": 1, "k": 2}} and more' % deep
    calls = spark.createDataFrame([(1, reply, None)], "call_id long, reply string, error string")
    got = {r.key: r.value for r in RP.extract_json_objects(calls).collect()}
    assert got == {"a": "1", "bad": None, "d": deep, "e": '{"k":2}'}
