"""Turning stored language-model calls into topics and labels.

``calls`` is the call log (``llm_calls``): one row per call with its site,
stage (discover, refine, assign), batch, the entries sent (assign only), the
raw reply and any error. Replies are parsed once per chosen call; all
per-batch groups are bounded by the handful of calls a batch gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlog.functions import replies as R
from wanderlog.operators.labelling import domains_needing_topics
from wanderlog.session import keep_last_of_repeated_keys

SCROLLING = "Scrolling"


def _parsed(calls: DataFrame) -> DataFrame:
    """Adds ``_obj`` (deduplicated entries or NULL) and ``parse_error``."""
    keep_last_of_repeated_keys(calls.sparkSession)
    with_obj = calls.withColumn("_obj", R.parse_object(F.col("reply")))
    error = (F.when(F.col("reply").isNull(), F.coalesce(F.col("error"), F.lit("call failed")))
             .when(F.instr(F.col("reply"), "{") == 0, F.lit(R.NO_OBJECT))
             .when(F.col("_obj").isNull(), F.lit(R.UNREADABLE)))
    return with_obj.withColumn("parse_error", error)


def extract_json_objects(calls: DataFrame) -> DataFrame:
    """One row per top-level key of each reply's object (value as JSON text);
    one row with NULL key and value and an error for an unreadable reply."""
    parsed = _parsed(calls.where(F.col("reply").isNotNull()))
    entries = F.when(F.col("parse_error").isNull(), F.col("_obj")).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("key"),
                         F.lit(None).cast("variant").alias("value"))))
    exploded = parsed.select("call_id", "parse_error", F.explode(entries).alias("_e"))
    return exploded.select("call_id", F.col("_e.key").alias("key"),
                           F.to_json(F.col("_e.value")).alias("value"),
                           F.col("parse_error").alias("error"))


def chosen_calls(calls: DataFrame, stage: str) -> DataFrame:
    """Per (domain, batch_id) of ``stage``: the latest call with a reply
    (ties: highest call_id), or the latest call when every call failed."""
    pick = F.max_by(F.struct("call_id", "entries", "reply", "error"),
                    F.struct(F.col("reply").isNotNull(), "called_at", "call_id"))
    chosen = (calls.where(F.col("stage") == stage).groupBy("domain", "batch_id")
              .agg(pick.alias("_c")))
    return chosen.select("domain", "batch_id", "_c.call_id", "_c.entries", "_c.reply", "_c.error")


def merge_assignments(calls: DataFrame) -> DataFrame:
    """One row per entry sent in each labelling batch, with its label list:
    the reply's string classes for the URL; ['None'] when its value has no
    usable classes list; [] when the URL is missing or the reply unusable."""
    parsed = _parsed(chosen_calls(calls, "assign"))
    labels = F.map_from_entries(F.coalesce(F.col("_obj"), F.array().cast(
        "array<struct<key:string,value:variant>>")))
    rows = parsed.select("domain", "batch_id", labels.alias("_labels"),
                         F.explode_outer("entries").alias("_entry"))
    rows = rows.where(F.col("_entry").isNotNull())
    value = F.try_element_at(F.col("_labels"), F.col("_entry.url"))
    classes = F.try_variant_get(value, "$.classes", "array<variant>")
    answered = F.coalesce(F.map_contains_key(F.col("_labels"), F.col("_entry.url")), F.lit(False))
    topics = (F.when(~answered, F.array().cast("array<string>"))
              .when(classes.isNull() | (F.size(classes) == 0), F.array(F.lit("None")))
              .otherwise(R.variant_strings(value, "$.classes")))
    return rows.select("domain", "batch_id", F.col("_entry.url").alias("url"),
                       F.col("_entry.title").alias("title"), topics.alias("topics"))


def tag_scrolling(labelled: DataFrame, sites: DataFrame) -> DataFrame:
    """Append 'Scrolling' (once) to URLs containing one of the site's patterns."""
    patterns = sites.select("domain", F.col("scrolling_patterns").alias("_patterns"))
    joined = labelled.join(patterns, "domain", "left")
    hit = F.coalesce(F.exists(F.coalesce("_patterns", F.array().cast("array<string>")),
                              lambda p: F.col("url").contains(p)), F.lit(False))
    tagged = F.when(hit & ~F.array_contains("topics", SCROLLING),
                    F.array_append("topics", F.lit(SCROLLING))).otherwise(F.col("topics"))
    return joined.select("domain", "batch_id", "url", "title", tagged.alias("topics"))


def failed_batches(calls: DataFrame, stage: str) -> DataFrame:
    """Batches of ``stage`` whose chosen call failed or whose reply is unreadable."""
    parsed = _parsed(chosen_calls(calls, stage))
    return parsed.where(F.col("parse_error").isNotNull()).select(
        "domain", F.lit(stage).alias("stage"), "batch_id", "call_id",
        F.col("parse_error").alias("reason"))


def assign_topics_from_replies_rows(labelled: DataFrame, classifications: DataFrame) -> DataFrame:
    """Classification rows for labelled entries whose URL is not stored yet."""
    stored = classifications.where(F.col("url").isNotNull()).select("domain", "url")
    fresh = labelled.where(F.col("url").isNotNull()).join(stored, ["domain", "url"], "left_anti")
    return fresh.select("domain", "title", "url", "topics", F.lit("llm").alias("label_source"))


def assign_topics_from_replies(calls: DataFrame, sites: DataFrame,
                               classifications: DataFrame) -> DataFrame:
    """New classification rows from labelling replies, skipping labelled URLs."""
    tagged = tag_scrolling(merge_assignments(calls), sites)
    return assign_topics_from_replies_rows(tagged, classifications)


def topic_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    """One topic definition per key of each readable reply object."""
    rows = parsed.where(F.col("parse_error").isNull()).select(
        "domain", *extra, F.explode("_obj").alias("_e"))
    v = F.col("_e.value")
    return rows.select(
        "domain", *extra, F.col("_e.key").alias("topic_name"),
        R.variant_string(v, "$.description").alias("description"),
        F.coalesce(R.variant_strings(v, "$.example_domains"),
                   F.array().cast("array<string>")).alias("example_domains"),
        F.coalesce(R.variant_strings(v, "$.example_titles"),
                   F.array().cast("array<string>")).alias("example_titles"))


def discover_topics_from_replies(calls: DataFrame, topics: DataFrame) -> DataFrame:
    """New topic definitions from discovery replies: per (domain, name) the
    lowest batch wins (then lowest call); names already stored are skipped."""
    parsed = _parsed(chosen_calls(calls, "discover"))
    found = topic_rows(parsed, "batch_id", "call_id")
    best = F.min_by(F.struct("description", "example_domains", "example_titles", "batch_id"),
                    F.struct("batch_id", "call_id"))
    first = found.groupBy("domain", "topic_name").agg(best.alias("_t"))
    stored = topics.where(F.col("stage") == "discovered").select("domain", "topic_name")
    fresh = first.join(stored, ["domain", "topic_name"], "left_anti")
    return fresh.select("domain", "topic_name", "_t.description", "_t.example_domains",
                        "_t.example_titles", "_t.batch_id")


def latest_refinements(calls: DataFrame, sites_needing: DataFrame) -> DataFrame:
    """Per site needing refinement: its latest refine call with a reply, parsed."""
    refine = calls.where((F.col("stage") == "refine") & F.col("reply").isNotNull())
    pick = F.max_by(F.struct("call_id", "reply"), F.struct("called_at", "call_id"))
    latest = refine.groupBy("domain").agg(pick.alias("_c")).select(
        "domain", "_c.call_id", "_c.reply")
    joined = sites_needing.select("domain").join(latest, "domain", "left")
    return _parsed(joined.withColumn("error", F.lit(None).cast("string")))


def refine_topics_from_replies(calls: DataFrame, topics: DataFrame, sites: DataFrame,
                               history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refined topics of sites still needing refinement, and the sites whose
    reply is missing or unreadable (``domain``, ``reason``)."""
    needing = domains_needing_topics(history, topics, sites).where("needs_refinement")
    parsed = latest_refinements(calls, needing)
    rows = topic_rows(parsed)
    failed = parsed.where(F.col("parse_error").isNotNull()).select(
        "domain", F.when(F.col("reply").isNull(), F.lit("no refinement reply"))
        .otherwise(F.col("parse_error")).alias("reason"))
    return rows, failed
