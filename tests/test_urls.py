from pyspark.sql import functions as F

from wanderlog.operators import fact as FA
from wanderlog.operators import labelling as LB


def _history(spark, urls):
    return spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id bigint, url string")


def test_url_parts_edge_cases(spark):
    urls = ["https://a.example/r/x/y?q=1#f", "https://a.example", "https://u:p@a.example:8080/r/",
            "https://a_b.example/x y", "file:///tmp/a.pdf", "about:blank", None,
            "https://h.example//a//b"]
    got = {r["url"]: r for r in FA.url_parts(_history(spark, urls)).collect()}
    assert len(got) == len(urls)
    r = got["https://a.example/r/x/y?q=1#f"]
    assert (r.path_level_1, r.path_level_2, r.path_level_3, r.domain_depth_3) == \
        ("a.example", "r", "x", "a.example/r/x")
    r = got["https://a.example"]
    assert (r.path_level_2, r.path_level_6, r.domain_depth_3) == ("", "", "a.example//")
    r = got["https://u:p@a.example:8080/r/"]
    assert (r.path_level_1, r.path_level_2, r.path_level_3, r.domain_depth_3) == \
        ("a.example", "r", "", "a.example/r/")
    assert got["https://a_b.example/x y"].path_level_2 == "x y"
    r = got["file:///tmp/a.pdf"]
    assert (r.path_level_1, r.path_level_2, r.path_level_3, r.domain_depth_1) == \
        (None, "tmp", "a.pdf", None)
    assert all(v is None for v in got["about:blank"][1:])
    assert all(v is None for v in got[None][1:])
    r = got["https://h.example//a//b"]
    assert (r.path_level_2, r.path_level_3, r.path_level_4, r.domain_depth_3) == \
        ("", "a", "", "h.example//a")


def test_url_host_path(spark):
    df = _history(spark, ["https://u:p@a.example:8080/r/", "about:blank", None])
    got = {r["url"]: (r["host"], r["path"]) for r in FA.url_host_path(df).collect()}
    assert got == {"https://u:p@a.example:8080/r/": ("a.example", "r/"), "about:blank": (None, None)}


def test_domain_tokens(spark):
    sites = spark.createDataFrame([("m.site.example",), ("localhost",), (".com",)], "domain string")
    got = {r["domain"]: r["token"] for r in LB.domain_tokens(sites).collect()}
    assert got == {"m.site.example": "M_SITE", "localhost": "LOCALHOST", ".com": ".COM"}
    got = LB.domain_tokens(sites, "TOPICS").where(F.col("domain") == "localhost").first()["token"]
    assert got == "LOCALHOST_TOPICS"
