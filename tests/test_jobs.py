from wanderlog import jobs


def test_materialize_counts_match_queries(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in jobs.materialize(spark, odd_dir).collect()}
    assert counts == {
        "sessionize": jobs.sessionize(spark, odd_dir).count(),
        "time_features": jobs.time_features(spark, odd_dir).count(),
        "url_parts": jobs.url_parts(spark, odd_dir).count(),
        "activity_fact": jobs.activity_fact(spark, odd_dir).count(),
    }
    again = {r.table_name: r.row_count for r in jobs.materialize(spark, odd_dir).collect()}
    assert again == counts


def test_write_csv_reads_back_the_activity_log(spark, odd_dir):
    back = sorted(tuple(r) for r in jobs.write_csv(spark, odd_dir).collect())
    log = sorted(tuple(str(v) for v in r) for r in jobs.parse_activity_log(spark, odd_dir).collect())
    assert back == log


def test_quality_checks_report_offenders(spark, odd_dir):
    report = jobs.quality_checks(spark, odd_dir).collect()
    unique = {(r.domain, r.value): r.row_count for r in report
              if r.check == "unique" and r.table_name == "classifications"}
    expected = {(r.domain, r.url): r.row_count for r in jobs.check_unique(spark, odd_dir).collect()}
    assert unique == expected
    related = {(r.domain, r.value) for r in report if r.check == "relationship"}
    assert related == {(r.domain, r.url) for r in jobs.check_relationship(spark, odd_dir).collect()}
    assert not [r for r in report if r.table_name in ("raw_history", "activity_fact")]


def test_activity_fact_refuses_repeated_ids(spark, odd_dir, tmp_path):
    import pytest

    from wanderlog.sources.tables import read_table

    # a made-up visit table where one id is loaded twice
    visits = read_table(spark, odd_dir, "raw_history").limit(50)
    visits.unionByName(visits.limit(1)).write.parquet(str(tmp_path / "raw_history.parquet"))
    with pytest.raises(jobs.DataTestFailure):
        jobs.activity_fact(spark, str(tmp_path), table="activity_fact_repeated_ids")
