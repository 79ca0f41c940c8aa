"""Bringing labels to the spelling of a site's topics, and measuring the classifier."""

import hashlib

from pyspark.sql import functions as F

from wanderlog.operators import classifier as CL
from wanderlog.operators import labelling as LB

# Labels and titles are made up for the tests.
LABELLED = "domain string, title string, url string, topics array<string>, label_source string"


def test_labels_take_the_spelling_of_topics(spark):
    topics = spark.createDataFrame(
        [("a", "refined", "Trading"), ("a", "refined", "maps "), ("a", "refined", "Maps"), ("a", "discovered", "Food"),
         ("b", "refined", "Food")], "domain string, stage string, topic_name string")
    lists = {
        ("a", "1"): (["trading ", "Trading", "MAPS"], ["Trading", "Maps"]),
        ("a", "2"): (["Food", None, "none", None, "food", "None"], ["Food", None, "None", "food"]),
        ("a", "3"): ([], []), ("a", "4"): (["maps ", "Maps"], ["maps ", "Maps"]),
        ("b", "1"): ([" FOOD", "Trading"], ["Food", "Trading"]), ("c", "1"): (["Scrolling ", "x"], ["Scrolling", "x"]),
    }
    rows = spark.createDataFrame([(d, None, u, before, "llm") for (d, u), (before, _) in lists.items()] * 2, LABELLED)
    spellings = LB.label_spellings(rows, topics)
    aligned = LB.align_topic_labels(rows, spellings)
    assert aligned.columns == rows.columns and aligned.count() == 2 * len(lists)
    assert {(r["domain"], r["url"]): r["topics"] for r in aligned.collect()} == {k: after for k, (_, after) in lists.items()}
    again = LB.align_topic_labels(aligned, LB.label_spellings(aligned, topics))
    assert sorted(map(str, again.collect())) == sorted(map(str, aligned.collect()))
    unknown = {(r["domain"], r["label"]) for r in spellings.where("name IS NULL").collect()}
    assert unknown == {("a", "Food"), ("a", "food"), ("b", "Trading"), ("c", "x")}


def test_evaluation_equals_separate_models_for_each_fold(spark):
    rows = [("s 1", f"u{i}", f"{'red apple' if i % 2 else 'blue boat'} {i % 5}", ["fruit"] if i % 2 else ["ship", "all"])
            for i in range(24)]
    rows += [("s 1", "odd", "apple boat", ["rare"]), ("lonely", "only", "red", ["fruit"])]
    examples = spark.createDataFrame(rows, "domain string, url string, title string, topics array<string>")

    def fold(url):
        return int(hashlib.md5(url.encode()).hexdigest()[0], 16) % 4

    found = set()
    for k in range(4):
        own = [r[1] for r in rows if fold(r[1]) == k]
        model = CL.train_topic_classifier(examples.where(~F.col("url").isin(own)))
        for r in CL.predict_topics(model, examples.where(F.col("url").isin(own))).collect():
            found |= {(r["domain"], r["url"], label) for label in r["topics"]}
    expected = {}
    for domain, label in {(d, x) for d, _, _, topics in rows for x in topics}:
        held = {u for d, u, _, topics in rows if d == domain and label in topics}
        hits = {u for d, u, x in found if (d, x) == (domain, label)}
        expected[domain, label] = (len(held), len(held & hits), len(hits - held))
    result = CL.evaluate_topic_classifier(examples).collect()
    assert {(r[0], r[1]): tuple(r[2:5]) for r in result} == expected and len(result) == len(expected)
    by_label = {r["label"]: r for r in result if r["domain"] == "s 1"}
    assert by_label["fruit"]["f1"] > 0.9 and by_label["rare"]["recall"] == 0
    assert by_label["rare"]["precision"] is None
