"""Browsing within sessions that go on for long."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wanderlog.operators import browsing

START = datetime(2025, 3, 1)


def _visits(spark, urls):
    """One visit a minute, so that all are one session; two share each third minute."""
    rows = [(i, START + timedelta(seconds=40 * i), u, None if u is None else u.split("/")[2], None) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "id long, datetime timestamp_ntz, url string, domain string, client_id string")


def test_a_search_leads_to_pages_of_later_minutes(spark):
    urls = ["http://a/x", "http://s/?q=Tea", "http://a/1", "http://a/2", "http://a/1", None, "http://s/?q=tea", "http://s/?q=tea",
            "http://a/1"]
    found = {tuple(r) for r in browsing.search_outcomes(_visits(spark, urls)).collect()}
    assert found == {("tea", "http://a/1", 2, 3), ("tea", "http://a/2", 1, 3), ("tea", None, 1, 3)}


def test_moves_between_sites_cross_minutes(spark):
    urls = ["http://a/1", "http://a/2", None, None, None, "http://b/", "http://b/", "http://b/", "http://a/"]
    found = {(r["from_domain"], r["to_domain"]): r["n_moves"] for r in browsing.site_flows(_visits(spark, urls)).collect()}
    assert found == {(None, "a"): 1, ("a", "b"): 1, ("b", "a"): 1, ("a", None): 1}


def test_no_task_orders_a_whole_session(spark):
    """Windows over visits are dealt by minute; those over sessions see one row a minute."""
    history = _visits(spark, ["http://a/1", "http://s/?q=tea"] * 500).withColumn(
        "datetime", F.lit(START) + F.make_dt_interval(secs=F.floor(F.col("id") / 250) * 60))
    minutes = browsing._minutes_of_sessions(history, "url").groupBy(*browsing.MINUTE).count().collect()
    assert sorted(r["count"] for r in minutes) == [250] * 4
    assert len({(r["device"], r["session_id"]) for r in minutes}) == 1
