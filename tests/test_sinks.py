from wanderlog.sources import sinks, stores
from wanderlog.sources.tables import CLASSIFICATIONS, TOPICS


def test_materialize_as_view_and_table(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    view = sinks.materialize(df, "wanderlog_test_view", kind="view")
    assert sorted(r.k for r in view.collect()) == [1, 2]
    table = sinks.materialize(df, "wanderlog_test_table", str(tmp_path / "t"))
    assert table.count() == 2
    again = sinks.materialize(df.where("k = 1"), "wanderlog_test_table", str(tmp_path / "t"))
    assert again.count() == 1 and spark.table("wanderlog_test_table").count() == 1


def test_absent_store_reads_empty(spark, tmp_path):
    df = stores.read_store(spark, str(tmp_path / "missing"), TOPICS)
    assert df.count() == 0 and df.columns == TOPICS.fieldNames()


def test_appending_nothing_adds_no_rows(spark, tmp_path):
    path = str(tmp_path / "labels")
    empty = spark.createDataFrame([], "domain string, title string, url string, "
                                      "topics array<string>, label_source string")
    stores.append_classifications(empty, path)
    assert stores.read_store(spark, path, CLASSIFICATIONS).count() == 0
    one = spark.createDataFrame([("s.example", "t", "u", ["A"], "llm")], empty.schema)
    stores.append_classifications(one, path)
    stores.append_classifications(empty, path)
    rows = stores.read_store(spark, path, CLASSIFICATIONS).collect()
    assert len(rows) == 1 and rows[0].classified_at is not None


def test_new_topics_get_empty_lists_not_null(spark, tmp_path):
    path = str(tmp_path / "topics")
    new = spark.createDataFrame([("s.example", "T", None, None, None, 3)],
                                "domain string, topic_name string, description string, "
                                "example_domains array<string>, example_titles array<string>, "
                                "batch_id bigint")
    stores.append_topics(new, path, stage="discovered")
    row = stores.read_store(spark, path, TOPICS).first()
    assert (row.example_domains, row.example_titles, row.description, row.stage) == \
        ([], [], None, "discovered")
