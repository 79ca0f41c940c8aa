from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from brute import brute_timeline
from wanderlog.operators import timeline as TL
from wanderlog.sources.tables import read_table

COLS = ["prev_datetime", "next_datetime", "seconds_since_last_visit", "minutes_since_last_visit",
        "seconds_until_next_visit", "flag_20_min_new_session", "flag_5_min_new_session",
        "session_id_20_min", "session_id_5_min"]


def _check(spark, df, by=None, **kw):
    rows = [r.asDict() for r in df.select("id", "datetime", *( [by] if by else [])).collect()]
    expect = brute_timeline(rows, by=by)
    got = TL.timeline(df, by=(by,) if by else (), **kw).collect()
    assert len(got) == len(rows)
    for g in got:
        e = expect[g["id"]]
        for c in COLS:
            assert g[c] == e[c], (g["id"], c, g[c], e[c])


def test_timeline_matches_plain_order_on_odd_rows(spark, odd_dir):
    _check(spark, read_table(spark, odd_dir, "raw_history"))


def test_timeline_small_null_time_buckets(spark, odd_dir):
    df = read_table(spark, odd_dir, "raw_history")
    _check(spark, df, null_time_bucket_ids=7)


def test_timeline_with_busy_minutes_split(spark, odd_dir):
    df = read_table(spark, odd_dir, "raw_history")
    _check(spark, df, max_bucket_rows=2)
    _check(spark, df, by="client_id", max_bucket_rows=2)


def test_timeline_per_client(spark, odd_dir):
    _check(spark, read_table(spark, odd_dir, "raw_history"), by="client_id")


def test_timeline_edge_cases(spark):
    # Boundary counting, ties and the 12,000 s bound, on hand-made visits.
    t = [
        (1, "2025-06-01 06:59:45"), (2, "2025-06-01 07:00:00.9"), (3, "2025-06-01 07:00:01.1"),
        (4, "2025-06-01 07:00:59"), (6, "2025-06-01 07:20:00"), (5, "2025-06-01 07:20:00"),
        (7, "2025-06-01 07:23:00"), (8, "2025-06-01 07:28:00"), (9, "2025-06-01 10:48:00"),
        (10, "2025-06-01 14:08:01"), (11, "2025-06-02 00:00:00"), (12, None), (13, None),
    ]
    rows = [(i, datetime.fromisoformat(d) if d else None) for i, d in t]
    df = spark.createDataFrame(rows, "id bigint, datetime timestamp_ntz")
    got = {r["id"]: r for r in TL.sessionize(df).collect()}
    assert got[5]["minutes_since_last_visit"] == 20 and got[5]["seconds_since_last_visit"] == 1141
    assert got[5]["session_id_20_min"] == 2 and got[6]["session_id_20_min"] == 2
    assert got[6]["seconds_since_last_visit"] == 0
    assert got[8]["session_id_5_min"] == 3
    assert got[9]["seconds_since_last_visit_categories"] == ">20 min"
    assert got[9]["attention_span"] == "Sustained Engagement"
    assert got[10]["attention_span"] == "Session Break"
    assert got[1]["seconds_since_last_visit_categories"] == ">20 min"
    assert [got[i]["session_id_20_min"] for i in (9, 10, 11, 12, 13)] == [3, 4, 5, 5, 6]
    assert got[11]["seconds_until_next_visit"] is None


def test_time_features(spark):
    rows = [(1, datetime(2025, 6, 1, 6, 59)), (2, datetime(2025, 6, 2, 7, 0)),
            (3, datetime(2025, 6, 7, 23, 0)), (4, None)]
    df = spark.createDataFrame(rows, "id bigint, datetime timestamp_ntz")
    got = {r["id"]: r for r in TL.time_features(df).collect()}
    assert (got[1]["day_of_week"], got[1]["time_of_day"]) == (0, "Night")
    assert (got[2]["day_of_week"], got[2]["time_of_day"]) == (1, "Morning")
    assert (got[3]["day_of_week"], got[3]["hour_of_day"], got[3]["time_of_day"]) == (6, 23, "Evening")
    assert (got[4]["day_of_week"], got[4]["time_of_day"]) == (None, "Night")


def test_coarse_buckets_give_same_neighbours(spark, odd_dir):
    df = read_table(spark, odd_dir, "raw_history")
    cols = ["prev_datetime", "next_datetime", "seconds_since_last_visit",
            "minutes_since_last_visit", "seconds_until_next_visit"]
    fine = {r["id"]: tuple(r[c] for c in cols)
            for r in TL.timeline(df, by=("client_id",)).collect()}
    coarse = {r["id"]: tuple(r[c] for c in cols)
              for r in TL.timeline(df, by=("client_id",), thresholds=(),
                                   bucket_seconds=86_400).collect()}
    assert coarse == fine

BASE = datetime(2025, 3, 30, 0, 58, 0)
# Offsets in seconds, few distinct values so that ties, same-minute visits and
# exact 20-minute boundaries are common.
OFFSETS = st.one_of(st.none(), st.sampled_from([0, 1, 59, 60, 61, 300, 1199, 1200, 1201, 3600,
                                                7200, 12000, 86400]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(OFFSETS, st.sampled_from(["a", "b", None])), min_size=1, max_size=25))
def test_timeline_property(spark, visits):
    rows = [(i + 1, BASE + timedelta(seconds=o, microseconds=i) if o is not None else None, c)
            for i, (o, c) in enumerate(visits)]
    df = spark.createDataFrame(rows, "id bigint, datetime timestamp_ntz, client_id string")
    _check(spark, df)
    _check(spark, df, by="client_id")
    _check(spark, df, max_bucket_rows=1)
    _check(spark, df, by="client_id", max_bucket_rows=1)


def test_busy_minute_is_split(spark):
    # 39 visits over one minute, plus a tie and a visit in the next minute
    rows = [(i, BASE + timedelta(milliseconds=1500 * i)) for i in range(0, 39)]
    rows += [(100, BASE + timedelta(milliseconds=1500 * 7)), (101, BASE + timedelta(seconds=61))]
    df = spark.createDataFrame(rows, "id bigint, datetime timestamp_ntz")
    _check(spark, df, max_bucket_rows=5)
    keyed = df.select("id", "datetime", F.lit(False).alias("_isnull"),
                      F.floor(TL.tc.epoch_seconds(F.col("datetime")) / 60).cast("bigint").alias("_b"))
    slices = TL._split_hot_buckets(keyed, [], 60, 5).select("_sub").distinct().count()
    assert slices == 8


def test_result_does_not_depend_on_partitions(spark, odd_dir):
    df = read_table(spark, odd_dir, "raw_history")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in TL.sessionize(df).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_long_gap_parameter(spark):
    rows = [(1, BASE), (2, BASE + timedelta(seconds=1199)), (3, BASE + timedelta(seconds=2399)),
            (4, BASE + timedelta(seconds=3600))]
    df = spark.createDataFrame(rows, "id bigint, datetime timestamp_ntz")
    cats = {r.id: r.seconds_since_last_visit_categories
            for r in TL.gap_category(df, long_gap=1200).collect()}
    spans = {r.id: r.attention_span for r in TL.attention_span(df, long_gap=1200).collect()}
    assert (cats[2], cats[3], cats[4]) == ("3 min to 20 min", ">20 min", ">20 min")
    assert (spans[3], spans[4]) == ("Sustained Engagement", "Session Break")
    default = {r.id: r.seconds_since_last_visit_categories for r in TL.gap_category(df).collect()}
    assert default[4] == "3 min to 20 min"
