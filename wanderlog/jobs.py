"""Runnable jobs: each takes a session and the folder holding the stored
tables, reads what it needs, runs the operators and returns a DataFrame.

Jobs that publish something (tables, CSV folders, appended rows) write under
the session's shared work folder (``wanderlog.session.shared_dir``), run
their declared checks, and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wanderlog.functions import timecols as tc
from wanderlog.functions.digests import row_digest
from wanderlog.operators import browsing as BR
from wanderlog.operators import cards as CA
from wanderlog.operators import classifier as CL
from wanderlog.operators import erasure as ER
from wanderlog.operators import fact as FA
from wanderlog.operators import labelling as LB
from wanderlog.operators import replies as RP
from wanderlog.operators import quality as Q
from wanderlog.operators import search as SE
from wanderlog.operators import timeline as TL
from wanderlog.plans import labelling as PL
from wanderlog.session import checkpointed, shared_dir
from wanderlog.sources import export_files as EF
from wanderlog.sources import history_json as HJ
from wanderlog.sources import stores as ST
from wanderlog.sources.sinks import append_rows, read_csv, read_parquet_table, string_schema
from wanderlog.sources.sinks import write_csv as write_csv_folder
from wanderlog.sources.sinks import materialize as publish
from wanderlog.sources.tables import CLASSIFICATIONS, RAW_HISTORY, TOPICS, Tables


log = logging.getLogger("wanderlog")


class DataTestFailure(RuntimeError):
    """A declared data test found offending rows."""


def _require_empty(df: DataFrame, what: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise DataTestFailure(f"{what}: {bad}")


# --- timeline -------------------------------------------------------------

def neighbor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.neighbor_visits(Tables(spark, data_dir).raw_history)


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.visit_gaps(Tables(spark, data_dir).raw_history)


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.session_flags(Tables(spark, data_dir).raw_history)


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.session_ids(Tables(spark, data_dir).raw_history)


def gap_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.gap_category(Tables(spark, data_dir).raw_history)


def attention_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.attention_span(Tables(spark, data_dir).raw_history)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.sessionize(Tables(spark, data_dir).raw_history)


def sessionize_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.sessionize_by_client(Tables(spark, data_dir).raw_history)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.time_features(Tables(spark, data_dir).raw_history)


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.time_of_day(Tables(spark, data_dir).raw_history)


# --- URLs -----------------------------------------------------------------

def url_host_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.url_host_path(Tables(spark, data_dir).raw_history)


def url_path_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.url_path_levels(Tables(spark, data_dir).raw_history)


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.url_parts(Tables(spark, data_dir).raw_history)


# --- activity fact ----------------------------------------------------------

def _publish_fact(fact: DataFrame, history: DataFrame, table: str) -> DataFrame:
    """Publish a fact as a rebuilt table and run its data tests
    (id unique, id not null, every id in the visits) in one Spark job."""
    fact = publish(fact, table, shared_dir(fact.sparkSession, "tables", table))
    test = (F.when(F.col("n_fact") == 0, None).when(F.col("id").isNull(), "activity_fact.id has NULLs")
            .when(F.col("n_fact") > 1, "activity_fact.id is not unique")
            .when(F.col("n_visits") == 0, "activity_fact.id missing from raw_history"))
    problems = Q.id_counts(history, fact).select(test.alias("test"), "id").where("test IS NOT NULL")
    _require_empty(problems, "activity_fact data tests failed")
    return fact


def activity_fact(spark: SparkSession, data_dir: str, table: str = "activity_fact") -> DataFrame:
    """Build the fact, publish it and run its data tests."""
    history = Tables(spark, data_dir).raw_history
    return _publish_fact(FA.activity_fact(history), history, table)


def refresh_activity_fact(spark: SparkSession, incoming: DataFrame, store: str,
                          table: str = "activity_fact") -> DataFrame:
    """Merge incoming visits into the visit table at ``store`` and bring the published fact up to date.

    Returned is the new fact with a column `change`, which tells for each row whether it is added,
    changed or unchanged. New visits can fall between stored ones and change their gaps and
    sessions. Refreshing without new visits changes nothing."""
    merged = merge_history_exports(spark, incoming, store)
    fact = checkpointed(FA.fact_changes(spark.table(table), FA.activity_fact(merged)))
    _publish_fact(fact.drop("change"), merged, table)
    return fact


def activity_fact_with_topics(spark: SparkSession, data_dir: str,
                              table: str = "activity_fact_with_topics") -> DataFrame:
    t = Tables(spark, data_dir)
    df = FA.activity_fact_with_topics(t.raw_history, t.classifications)
    return publish(df, table, shared_dir(spark, "tables", table))


def attach_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.attach_classifications(Tables(spark, data_dir).classifications)


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sessions, time features, URL parts and fact tables.

    Sessions and the fact share one timeline pass, checkpointed, so the
    visits are sorted once for both tables.
    """
    history = Tables(spark, data_dir).raw_history
    t = checkpointed(TL.timeline(history, keep=FA.FACT_TIMELINE_KEEP))
    built = {
        "sessionize": t.select(*TL.session_columns(t)),
        "time_features": TL.time_features(history),
        "url_parts": FA.url_parts(history),
        "activity_fact": FA.fact_from_timeline(t),
    }
    counts = []
    for name, df in built.items():
        saved = publish(df, name, shared_dir(spark, "tables", name))
        counts.append((name, saved.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.session_summary(Tables(spark, data_dir).raw_history)


def domain_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.domain_hourly_activity(FA.activity_fact(Tables(spark, data_dir).raw_history))


def topic_activity_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the fact's rows, which are the visits with a URL; the part of day
    depends only on the visit time, so no timeline is needed here."""
    t = Tables(spark, data_dir)
    visits = t.raw_history.where(F.col("url").isNotNull()).select(
        "id", "url", tc.time_of_day(F.col("datetime")).alias("time_of_day"))
    return FA.topic_activity_by_time_of_day(visits, t.classifications)


def client_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.client_daily_visits(Tables(spark, data_dir).raw_history)


def approx_url_count_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.approx_url_count_per_domain(Tables(spark, data_dir).raw_history)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.approx_gap_quantiles(FA.activity_fact(Tables(spark, data_dir).raw_history))


# --- data tests ----------------------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = Tables(spark, data_dir).classifications
    return Q.check_unique(labels, "url", within=("domain",)).select("domain", "url", "row_count")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    labels = Q.check_not_null(t.classifications, "url", ["domain", "title"]).select(
        F.lit("classifications").alias("table_name"), "domain", "title")
    visits = Q.check_not_null(t.raw_history, "id").select(
        F.lit("raw_history").alias("table_name"), F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("string").alias("title"))
    return labels.unionByName(visits)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    fact_urls = t.raw_history.where(F.col("url").isNotNull()).select("url")
    return Q.check_relationship(t.classifications, "url", fact_urls, "url",
                                within=("domain",)).select("domain", "url", "row_count")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distinct_rows(Tables(spark, data_dir).classifications)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, then run every declared test; prints pass/fail per test."""
    t = Tables(spark, data_dir)
    fact = publish(FA.activity_fact(t.raw_history), "activity_fact",
                   shared_dir(spark, "tables", "activity_fact"))
    report = Q.quality_report(t.raw_history, fact, t.classifications)
    failed = {(r["check"], r["table_name"], r["column_name"])
              for r in report.select("check", "table_name", "column_name").distinct().collect()}
    for check, table, column in Q.DECLARED_TESTS:
        if (check, table, column) in failed:
            log.warning("data test failed: %s %s.%s", check, table, column)
        else:
            log.info("data test passed: %s %s.%s", check, table, column)
    return report


# --- labelling preparation ----------------------------------------------------

def history_for_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.history_for_domains(t.raw_history, t.topic_domains)


def first_entry_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.first_entry_per_url(LB.history_for_domains(t.raw_history, t.topic_domains)) \
        .select("domain", "url", "title", "first_id")


def unclassified_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.pending_entries(t.raw_history, t.classifications, t.topic_domains) \
        .select("domain", "url", "title", "first_id")


def classified_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.classified_url_count(t.classifications, t.topic_domains)


def domains_needing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.domains_needing_topics(t.raw_history, t.topics, t.topic_domains)


def first_topic_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.first_topic_per_name(Tables(spark, data_dir).topics)


def batch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.batch_entries(t.raw_history, t.classifications, t.topic_domains)


def route_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.route_by_budget(t.raw_history, t.classifications, t.topic_domains) \
        .select("domain", "url", "batch_id", "route")


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.topic_catalog(Tables(spark, data_dir).topics)


def limit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.limit_entries(LB.history_for_domains(t.raw_history, t.topic_domains), t.topic_domains)


def shuffle_entries(spark: SparkSession, data_dir: str, seed: str = "0") -> DataFrame:
    t = Tables(spark, data_dir)
    limited = LB.limit_entries(LB.history_for_domains(t.raw_history, t.topic_domains),
                               t.topic_domains)
    return LB.shuffle_entries(limited, seed).select("id", "domain", "rank")


def domain_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.domain_tokens(Tables(spark, data_dir).topic_domains)


def read_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LB.read_topics(t.topics, t.topic_domains)


# --- stored replies -------------------------------------------------------------

def extract_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.extract_json_objects(Tables(spark, data_dir).llm_calls)


def merge_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.merge_assignments(Tables(spark, data_dir).llm_calls)


def tag_scrolling(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RP.tag_scrolling(RP.merge_assignments(t.llm_calls), t.topic_domains)


def _record(df: DataFrame, spark: SparkSession, name: str) -> None:
    """Append rows to the ``name`` log under the shared work folder."""
    append_rows(df.withColumn("recorded_at", F.localtimestamp()), shared_dir(spark, "logs", name))


def _seeded_store(spark: SparkSession, data_dir: str, name: str) -> str:
    """A writable copy of a stored table, for running an append job against a
    read-only snapshot. A fresh folder per run keeps reruns independent."""
    path = shared_dir(spark, "stores", uuid.uuid4().hex, name)
    ST.seed_store(getattr(Tables(spark, data_dir), name), path)
    return path


def assign_topics_from_replies(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Turn stored replies into labels, append them to the classifications store (a copy of the
    stored table unless ``store`` names one) and return them. Failed batches are recorded."""
    t = Tables(spark, data_dir)
    store = store or _seeded_store(spark, data_dir, "classifications")
    _record(RP.failed_batches(t.llm_calls, "assign"), spark, "failed_batches")
    new = checkpointed(RP.assign_topics_from_replies(
        t.llm_calls, t.topic_domains, ST.read_store(spark, store, CLASSIFICATIONS)))
    ST.append_classifications(new, store)
    return new


def discover_topics_from_replies(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Turn stored replies into new topics, append them to the topics store (a copy of the
    stored table unless ``store`` names one) and return them. Failed batches are recorded."""
    t = Tables(spark, data_dir)
    store = store or _seeded_store(spark, data_dir, "topics")
    _record(RP.failed_batches(t.llm_calls, "discover"), spark, "failed_batches")
    new = checkpointed(RP.discover_topics_from_replies(t.llm_calls, ST.read_store(spark, store, TOPICS)))
    ST.append_topics(new, store, stage="discovered")
    return new


def refine_topics_from_replies(spark: SparkSession, data_dir: str, strict: bool = False,
                               store: str | None = None) -> DataFrame:
    """Turn stored replies into refined topics, append them to the topics store and return them.

    Sites whose reply is unusable are logged as errors and recorded; ``strict`` then raises,
    after the other sites' topics are stored."""
    t = Tables(spark, data_dir)
    store = store or _seeded_store(spark, data_dir, "topics")
    rows, failed = RP.refine_topics_from_replies(
        t.llm_calls, ST.read_store(spark, store, TOPICS), t.topic_domains, t.raw_history)
    rows, failed = checkpointed(rows), checkpointed(failed)
    ST.append_topics(rows, store, stage="refined")
    bad = failed.collect()
    if bad:
        _record(failed, spark, "failed_refinements")
        for r in bad:
            log.error("refinement failed for %s: %s", r["domain"], r["reason"])
        if strict:
            raise PL.RefinementFailed(", ".join(f"{r['domain']}: {r['reason']}" for r in bad))
    return rows


def append_topics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The topics store after newly discovered topics from stored replies were appended."""
    store = store or _seeded_store(spark, data_dir, "topics")
    discover_topics_from_replies(spark, data_dir, store)
    return ST.read_store(spark, store, TOPICS).select(
        "domain", "topic_name", "description", "example_domains", "example_titles",
        "stage", "batch_id", "created_at")


def append_classifications(spark: SparkSession, data_dir: str,
                           store: str | None = None) -> DataFrame:
    """The classifications store after new labels from stored replies were appended."""
    store = store or _seeded_store(spark, data_dir, "classifications")
    assign_topics_from_replies(spark, data_dir, store)
    return ST.read_store(spark, store, CLASSIFICATIONS)


def align_topic_labels(spark: SparkSession, data_dir: str, table: str = "aligned_labels") -> DataFrame:
    """Rewrite stored and newly assigned labels to the spelling of each site's refined topics and
    publish them. Labels outside a site's topics are recorded and logged."""
    labelled = checkpointed(append_classifications(spark, data_dir).drop("classified_at"))
    spellings = checkpointed(LB.label_spellings(labelled, Tables(spark, data_dir).topics))
    unknown = spellings.where("name IS NULL").select("domain", "label")
    _record(unknown, spark, "labels_outside_topics")
    for r in unknown.groupBy("domain").count().collect():
        log.warning("%s: %d labels outside the refined topics", r["domain"], r["count"])
    aligned = LB.align_topic_labels(labelled, spellings).select("domain", "title", "url", "topics", "label_source")
    return publish(aligned, table, shared_dir(spark, "tables", table))


# --- export ingest --------------------------------------------------------------

def read_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = Tables(spark, data_dir).history_exports
    _record(HJ.quarantined_documents(exports), spark, "quarantined_exports")
    return HJ.read_history_json(exports)


def epoch_micros_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return HJ.epoch_micros_to_datetime(HJ.read_history_json(Tables(spark, data_dir).history_exports))


PARSED_HISTORY_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("position", T.IntegerType()),
     T.StructField("datetime", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in HJ.TEXT_FIELDS])


def _parsed_exports(spark: SparkSession, exports: DataFrame, out: str | None = None) -> DataFrame:
    """Visits of export documents, published as a header CSV folder and read back; unreadable
    documents are quarantined."""
    _record(HJ.quarantined_documents(exports), spark, "quarantined_exports")
    out = out or shared_dir(spark, "csv", "parsed_history")
    write_csv_folder(HJ.parse_browser_history(exports), out)
    return read_csv(spark, out, PARSED_HISTORY_SCHEMA)


def _check_ids(visits: DataFrame) -> None:
    _require_empty(Q.check_unique(visits, "id"), "raw_history.id is not unique")
    _require_empty(Q.check_not_null(visits, "id", ["id"]), "raw_history.id has NULLs")


def _load_visits(spark: SparkSession, parsed: DataFrame, table: str) -> DataFrame:
    visits = publish(HJ.load_history(parsed), table, shared_dir(spark, "tables", table))
    _check_ids(visits)
    return visits


def parse_browser_history(spark: SparkSession, data_dir: str,
                          out: str | None = None) -> DataFrame:
    """Parse export documents, quarantine unreadable ones, publish the parsed
    visits as a header CSV folder and return them read back."""
    return _parsed_exports(spark, Tables(spark, data_dir).history_exports, out)


def load_history(spark: SparkSession, data_dir: str, table: str = "raw_history") -> DataFrame:
    """Parse exports to CSV, load the CSV with a typed schema into the visit
    table (ids and domains assigned), and check its ids."""
    return _load_visits(spark, parse_browser_history(spark, data_dir), table)


def import_history_files(spark: SparkSession, paths: str | list[str], table: str = "raw_history") -> DataFrame:
    """Load history export files (JSON) from files and folders into the visit table.

    As load_history, from files: those that are not one valid JSON object are recorded in the log
    quarantined_exports with path and reason, and don't stop the others."""
    return _load_visits(spark, _parsed_exports(spark, EF.read_history_files(spark, paths)), table)


def merge_history_exports(spark: SparkSession, incoming: DataFrame, store: str) -> DataFrame:
    """Add to the visit table at ``store`` the incoming visits that it lacks, and return it.

    Exports overlap: each new one repeats old visits. Stored rows are never rewritten, and
    merging the same visits again adds nothing. Visits of sites that forget_sites erased from the
    store's folder stay out."""
    incoming = ER.without_sites(incoming, _erased_sites(spark, store.rpartition("/")[0]))
    new = checkpointed(HJ.new_visits(read_parquet_table(spark, store, RAW_HISTORY), incoming))
    added = new.count()
    log.info("%d visits added, %d already stored", added, incoming.select(row_digest(*HJ.CONTENT)).distinct().count() - added)
    append_rows(new, store)
    merged = read_parquet_table(spark, store, RAW_HISTORY)
    _check_ids(merged)
    return merged


FORGETFUL_TABLES = ["raw_history", "classifications", "topics", "llm_calls"]


def _erased_sites(spark: SparkSession, folder: str) -> list[str]:
    """The sites erased from a folder of tables; people name them one by one, so they are few."""
    rows = read_parquet_table(spark, f"{folder}/erased_sites.parquet", string_schema(["site"]))
    return [r["site"] for r in rows.distinct().orderBy("site").collect()]


def forget_sites(spark: SparkSession, data_dir: str, sites: Sequence[str] = ER.SITES,
                 out: str | None = None) -> DataFrame:
    """Erase sites from the stored visits, labels, topics and model calls, and count the rows per site.

    The four tables are written to the new folder ``out`` without the rows that belong to a site,
    and the activity fact is published from there. The folder also remembers the sites: merging
    exports into its visits leaves theirs out. The counts for history_exports tell how many visits
    of the present exports that concerns. The old tables stay; delete them when nothing
    reads them any more."""
    t = Tables(spark, data_dir)
    out = out or f"{shared_dir(spark, 'stores')}/{uuid.uuid4().hex}"
    for name in FORGETFUL_TABLES:
        ER.without_sites(getattr(t, name), sites).write.parquet(f"{out}/{name}.parquet")
    erased = dict.fromkeys([*_erased_sites(spark, data_dir), *sites])
    spark.createDataFrame([(s,) for s in erased], "site string").write.parquet(f"{out}/erased_sites.parquet")
    activity_fact(spark, out)
    rows = {name: getattr(t, name) for name in FORGETFUL_TABLES}
    rows["history_exports"] = HJ.parse_browser_history(t.history_exports)
    counts = [ER.rows_per_site(df, sites).select(F.lit(name).alias("table_name"), "site", "n_removed")
              for name, df in rows.items()]
    return reduce(DataFrame.unionByName, counts)


FILE_CARD_KEYS = ["file_name", "card_no"]


def import_activity_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the HTML activity exports under a folder and return one log row per card.

    The log is published as header CSV, and so is the video log of the video files."""
    cards = EF.read_activity_files(spark, folder, CA.CARD_MARKER)
    tokens = checkpointed(CA.tokenized(cards, FILE_CARD_KEYS).drop("card_html"))
    activity = CA.card_fields(tokens, keys=FILE_CARD_KEYS)
    write_csv_folder(activity, shared_dir(spark, "csv", "activity_log"))
    videos = CA.video_fields(tokens.where(F.col("file_name").contains(CA.VIDEO_FOLDER)), keys=FILE_CARD_KEYS)
    write_csv_folder(videos.where("_is_watch").drop("_is_watch"), shared_dir(spark, "csv", "video_log"))
    return activity


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.read_activity_cards(Tables(spark, data_dir).activity_exports)


def read_activity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir)


def card_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.tokenized(_cards(spark, data_dir)).select(*CA.CARD_KEYS,
                                                        CA.header_expr().alias("Header"))


def card_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.tokenized(_cards(spark, data_dir)).select(*CA.CARD_KEYS, CA.link_expr().alias("URL"))


def card_trailing_datetime(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return CA.tokenized(_cards(spark, data_dir)).select(
        *CA.CARD_KEYS, CA.trailing_datetime_expr(n).alias("Datetime"))


def card_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.tokenized(_cards(spark, data_dir)).select(*CA.CARD_KEYS,
                                                        CA.product_expr().alias("Product"))


ACTIVITY_LOG_COLUMNS = ["file_name", "fragment_no", "card_no", "Header", "URL", "Datetime",
                        "Product"]
VIDEO_LOG_COLUMNS = ["file_name", "fragment_no", "card_no", "Date", "Time", "Action", "Title",
                     "Channel", "URL"]


def parse_activity_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse every card into the activity log and publish it as header CSV."""
    log_df = checkpointed(CA.parse_activity_log(Tables(spark, data_dir).activity_exports))
    out = out or shared_dir(spark, "csv", "activity_log")
    write_csv_folder(log_df, out)
    return log_df


def write_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the activity log as header CSV and return the folder read back,
    every column as a string."""
    log_df = CA.parse_activity_log(Tables(spark, data_dir).activity_exports)
    out = out or shared_dir(spark, "csv", "activity_log")
    write_csv_folder(log_df, out)
    return read_csv(spark, out, string_schema(ACTIVITY_LOG_COLUMNS))


def watch_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.watch_cards(_cards(spark, data_dir))


def video_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.tokenized(_cards(spark, data_dir)).select(*CA.CARD_KEYS,
                                                        CA.action_expr().alias("Action"))


def video_title_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = CA.video_fields(_cards(spark, data_dir))
    return fields.where("_is_watch").select(*CA.CARD_KEYS, "URL", "Title", "Channel")


def video_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CA.tokenized(_cards(spark, data_dir))
    date, time = CA.date_time_exprs()
    return t.select(*CA.CARD_KEYS, date.alias("Date"), time.alias("Time"))


def parse_video_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the video-history export into the video log and publish it as CSV."""
    videos = checkpointed(CA.parse_video_history(Tables(spark, data_dir).activity_exports))
    out = out or shared_dir(spark, "csv", "video_log")
    write_csv_folder(videos, out)
    return videos.select(*VIDEO_LOG_COLUMNS)


def channel_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.channel_watch_counts(CA.parse_video_history(Tables(spark, data_dir).activity_exports))


# --- local classifier -------------------------------------------------------------

def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.training_examples(Tables(spark, data_dir).classifications)


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.binarize_labels(CL.training_examples(Tables(spark, data_dir).classifications))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.tfidf_features(CL.training_examples(Tables(spark, data_dir).classifications))


def train_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    model = CL.train_topic_classifier(CL.training_examples(Tables(spark, data_dir).classifications))
    return model.weights


def _model_entries(t: Tables) -> DataFrame:
    routed = LB.route_by_budget(t.raw_history, t.classifications, t.topic_domains)
    return routed.where(F.col("route") == "model").select("domain", "url", "title")


def predict_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the entries beyond each site's budget; only those sites' models
    are trained (the predictions are the same, the work is not)."""
    t = Tables(spark, data_dir)
    entries = checkpointed(_model_entries(t))
    examples = CL.training_examples(t.classifications).join(
        entries.select("domain").distinct(), "domain", "left_semi")
    return CL.predict_topics(CL.train_topic_classifier(examples), entries)


def save_and_reload_classifier(spark: SparkSession, data_dir: str,
                               model_dir: str | None = None) -> DataFrame:
    """Train models for sites without a saved one, save them, then predict
    with the models loaded back from storage in a separate session. Each data
    folder has its own model folder, so a later run reuses the models."""
    t = Tables(spark, data_dir)
    model_dir = model_dir or shared_dir(
        spark, "models", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    saved = CL.load_classifier(spark, model_dir)
    new = CL.train_missing(CL.training_examples(t.classifications), saved)
    CL.save_classifier(new, model_dir)
    reloaded = CL.load_classifier(spark.newSession(), model_dir)
    return CL.predict_topics(reloaded, _model_entries(t))


# --- further analytics ---------------------------------------------------------------

def session_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    visits = TL.timeline(t.raw_history, keep=("url",), thresholds=(20,)).select(
        F.col("session_id_20_min").alias("session_id"), "url")
    return FA.session_topic_mix(visits, t.classifications)


def revisit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.revisit_intervals(Tables(spark, data_dir).raw_history)


def find_pages(spark: SparkSession, data_dir: str, searches: Sequence[str] = SE.SEARCHES) -> DataFrame:
    return SE.find_pages(Tables(spark, data_dir).raw_history, searches)


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.page_dwell_time(Tables(spark, data_dir).raw_history)


def domain_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.domain_session_paths(Tables(spark, data_dir).raw_history)


def site_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.site_flows(Tables(spark, data_dir).raw_history)


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.search_outcomes(Tables(spark, data_dir).raw_history)


def time_spent_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return BR.time_spent_by_topic(t.raw_history, t.classifications)


def monthly_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FA.monthly_topic_trends(t.raw_history, t.classifications)


def evaluate_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.evaluate_topic_classifier(CL.training_examples(Tables(spark, data_dir).classifications))


def activity_timeline(spark: SparkSession, data_dir: str, table: str = "activity_timeline") -> DataFrame:
    """Publish browser visits, general activity and videos as one timeline, and log how many rows
    of each source have no time."""
    visits = Tables(spark, data_dir).raw_history
    timeline = publish(CA.activity_timeline(visits, _cards(spark, data_dir)), table, shared_dir(spark, "tables", table))
    for r in timeline.groupBy("source").agg(F.count_if(F.col("datetime").isNull()).alias("n")).collect():
        log.info("%s: %d rows without a time", r["source"], r["n"])
    return timeline


def match_activity_to_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = Tables(spark, data_dir).raw_history
    cards = checkpointed(CA.activity_timeline(visits.limit(0), _cards(spark, data_dir)))
    return CA.match_activity_to_visits(cards, visits)
