"""Topic labelling jobs that call a language model: discover, refine, assign,
classify (model within budget, local classifier beyond it) and the end-to-end
run over all configured sites.

The model is user-supplied: ``llm`` is a factory returning a ``str -> str``
callable, made once per partition. Calls are side effects, so

- every call is appended to a call log before anything parses it, keyed by a
  hash of its prompt; a prompt whose reply is already logged is never sent
  again, which makes reruns and restarts cheap;
- labels are stored wave by wave (a few batches per Spark job), so a stop
  loses at most the wave in flight, and a rerun skips stored URLs;
- task retries can still repeat a call (at-least-once), never a stored label.

Stores are Parquet folders (``LabellingStores``); the job functions never
overwrite them, they only append.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wanderlog.functions import prompts as P
from wanderlog.operators import classifier as CL
from wanderlog.operators import labelling as LB
from wanderlog.operators import replies as RP
from wanderlog.operators.ordering import row_numbers
from wanderlog.session import checkpointed
from wanderlog.sources import stores as ST
from wanderlog.sources.sinks import append_rows, read_parquet_table
from wanderlog.sources.tables import CLASSIFICATIONS, LLM_CALLS, TOPICS

log = logging.getLogger("wanderlog")

LLMFactory = Callable[[], Callable[[str], str]]

CALL_LOG = T.StructType(LLM_CALLS.fields + [T.StructField("prompt_hash", T.StringType())])


@dataclass(frozen=True)
class LabellingStores:
    """Folders of the topics, classifications, call log, saved models and the
    record of failed or unreadable batches."""
    topics: str
    classifications: str
    calls: str
    models: str
    failures: str

    @classmethod
    def under(cls, root: str) -> "LabellingStores":
        return cls(f"{root}/topics", f"{root}/classifications", f"{root}/llm_calls",
                   f"{root}/models", f"{root}/failures")

    def record_failures(self, failed: DataFrame) -> None:
        """Append failed batches (domain, stage, batch_id, call_id, reason), if any."""
        if not failed.isEmpty():
            append_rows(failed.withColumn("recorded_at", F.localtimestamp()), self.failures)

    def seed(self, topics: DataFrame, classifications: DataFrame, calls: DataFrame) -> None:
        """Start the stores from exported tables (run once per workspace)."""
        ST.seed_store(topics, self.topics)
        ST.seed_store(classifications, self.classifications)
        calls.withColumn("prompt_hash", F.lit(None).cast("string")) \
            .write.mode("overwrite").parquet(self.calls)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = {"topics": TOPICS, "classifications": CLASSIFICATIONS, "calls": CALL_LOG}[name]
        return read_parquet_table(spark, getattr(self, name), schema).select(*schema.fieldNames())


def run_time() -> dt.datetime:
    """The run time as a zone-less UTC timestamp."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


# --- calling the model ----------------------------------------------------------

def _caller(llm: LLMFactory):
    def run(batches):
        client = llm()
        for pdf in batches:
            replies, errors, stamps = [], [], []
            for prompt in pdf["prompt"]:
                try:
                    replies.append(client(prompt))
                    errors.append(None)
                except Exception as e:
                    replies.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
                stamps.append(pd.Timestamp(dt.datetime.now(dt.UTC).replace(tzinfo=None)))
            yield pdf.assign(reply=replies, error=errors, called_at=stamps)
    return run


def complete_prompts(prompts: DataFrame, llm: LLMFactory,
                     concurrency: int | None = None) -> DataFrame:
    """Send each row's ``prompt`` to the model; adds ``reply``, ``error`` and
    ``called_at``. One client per partition; ``concurrency`` repartitions the
    prompts to bound the number of simultaneous callers."""
    schema = T.StructType(prompts.schema.fields + [
        T.StructField("reply", T.StringType()), T.StructField("error", T.StringType()),
        T.StructField("called_at", T.TimestampNTZType())])
    if concurrency:
        prompts = prompts.repartition(concurrency)
    return prompts.mapInPandas(_caller(llm), schema)


def _hashed(prompts: DataFrame) -> DataFrame:
    return prompts.withColumn("prompt_hash", F.sha2(F.col("prompt"), 256))


def logged_answers(prompts: DataFrame, stores: LabellingStores) -> DataFrame:
    """The latest logged call with a reply for each of these prompts, whichever
    batch it was sent for: prompt_hash, call_id, reply, error, called_at."""
    wanted = _hashed(prompts).select("prompt_hash").distinct()
    calls = stores.read(prompts.sparkSession, "calls").where(F.col("reply").isNotNull())
    latest = F.max_by(F.struct("call_id", "reply", "error", "called_at"),
                      F.struct("called_at", "call_id"))
    return checkpointed(calls.join(wanted, "prompt_hash", "left_semi").groupBy("prompt_hash")
                        .agg(latest.alias("_c")).select("prompt_hash", "_c.*"))


def call_and_log(prompts: DataFrame, stores: LabellingStores, llm: LLMFactory,
                 concurrency: int | None = None, answered: DataFrame | None = None) -> DataFrame:
    """Call the model for prompts without a logged reply, append the calls to
    the log, and return one call per prompt.

    ``prompts`` has domain, stage, batch_id, entries and prompt. The calls
    returned carry these values even where the reply was logged for another
    batch, so a run that resumes with other batches neither repeats nor skips
    entries. ``answered`` is the prompts' ``logged_answers`` if already at hand.
    """
    keyed = _hashed(prompts)
    if answered is None:
        answered = logged_answers(prompts, stores)
    todo = keyed.join(answered, "prompt_hash", "left_anti")
    done = complete_prompts(todo.select("domain", "stage", "batch_id", "entries", "prompt",
                                        "prompt_hash"), llm, concurrency)
    call_id = F.abs(F.xxhash64("prompt_hash", "called_at", F.monotonically_increasing_id()))
    made = checkpointed(done.withColumn("call_id", call_id).select(*CALL_LOG.fieldNames()))
    append_rows(made, stores.calls)
    return keyed.join(answered, "prompt_hash").select(*CALL_LOG.fieldNames()).unionByName(made)


# --- discover and refine ----------------------------------------------------------

def discover_topics(spark: SparkSession, history: DataFrame, sites: DataFrame,
                    stores: LabellingStores, llm: LLMFactory, seed: str = "0",
                    concurrency: int | None = None) -> DataFrame:
    """Ask for up to ten topics per batch of each site's sampled visits (sites
    whose stored topics are still too few) and store new topic names."""
    topics = stores.read(spark, "topics")
    need = LB.domains_needing_topics(history, topics, sites).where("needs_discovery") \
        .select("domain")
    visits = LB.history_for_domains(history, sites).join(need, "domain", "left_semi")
    ranked = LB.shuffle_entries(LB.limit_entries(visits, sites), seed)
    batched = ranked.join(sites.select("domain", "discovery_batch"), "domain").select(
        "domain", "title", "url", F.col("rank").alias("_pos"),
        F.floor((F.col("rank") - 1) / F.col("discovery_batch")).cast("bigint").alias("batch_id"))
    batches = LB.batch_payloads(batched)
    prompts = checkpointed(batches.select(
        "domain", F.lit("discover").alias("stage"), "batch_id",
        F.lit(None).cast(LLM_CALLS["entries"].dataType).alias("entries"),
        P.discover_prompt(F.col("domain"), F.col("payload")).alias("prompt")))
    calls = call_and_log(prompts, stores, llm, concurrency)
    failed = checkpointed(RP.failed_batches(calls, "discover"))
    stores.record_failures(failed)
    n_failed = failed.count()
    if n_failed:
        sample = [(r["domain"], r["batch_id"], r["reason"]) for r in failed.limit(10).collect()]
        log.warning("%d discovery batches skipped (unreadable or failed replies), e.g. %s",
                    n_failed, sample)
    new = checkpointed(RP.discover_topics_from_replies(calls, topics))
    ST.append_topics(new, stores.topics, stage="discovered")
    return new


class RefinementFailed(RuntimeError):
    """The refinement reply of a site is missing or unreadable."""


def refine_topics(spark: SparkSession, history: DataFrame, sites: DataFrame,
                  stores: LabellingStores, llm: LLMFactory) -> DataFrame:
    """One call per site still needing refinement merges its discovered topics
    into 5 to 15 broader ones, which are stored as refined topics. Raises for
    a site whose reply cannot be read, after storing the others."""
    topics = stores.read(spark, "topics")
    discovered = topics.where(F.col("stage") == "discovered").select("domain").distinct()
    need = LB.domains_needing_topics(history, topics, sites).where("needs_refinement") \
        .select("domain").join(discovered, "domain", "left_semi")
    firsts = LB.first_topic_per_name(topics).join(need, "domain", "left_semi")
    items = F.sort_array(F.collect_list(F.struct(
        "topic_name", F.col("description").isNull().alias("_nodesc"), "description")))
    catalogs = firsts.groupBy("domain").agg(items.alias("_items")).select(
        "domain", F.to_json(F.transform("_items", lambda x: F.struct(
            x["topic_name"].alias("name"), x["description"].alias("description"))),
            LB.ENTRY_JSON_OPTIONS).alias("catalog"))
    prompts = checkpointed(catalogs.select(
        "domain", F.lit("refine").alias("stage"), F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(None).cast(LLM_CALLS["entries"].dataType).alias("entries"),
        P.refine_prompt(F.col("domain"), F.col("catalog")).alias("prompt")))
    calls = call_and_log(prompts, stores, llm)
    parsed = RP.latest_refinements(calls, need)
    rows = checkpointed(RP.topic_rows(parsed))
    ST.append_topics(rows, stores.topics, stage="refined")
    bad = parsed.where(F.col("parse_error").isNotNull()).select("domain", "parse_error").collect()
    if bad:
        raise RefinementFailed("; ".join(f"{r['domain']}: {r['parse_error']}" for r in bad))
    return rows


# --- assign and classify -------------------------------------------------------------

def _waves(entries: DataFrame, wave_batches: int) -> DataFrame:
    """Each batch of the entries with its wave of ``wave_batches`` batches."""
    keys = entries.select("domain", "batch_id").distinct()
    numbered = row_numbers(keys, [], ["domain", "batch_id"], F.col("domain"), name="_n")
    wave = F.floor((F.col("_n") - 1) / wave_batches).cast("bigint")
    return numbered.select("domain", "batch_id", wave.alias("_wave"))


def assign_topics(spark: SparkSession, routed: DataFrame, sites: DataFrame,
                  stores: LabellingStores, llm: LLMFactory, wave_batches: int = 64,
                  max_waves: int | None = None, retry_failed: bool = False,
                  concurrency: int | None = None, run_at: dt.datetime | None = None) -> int:
    """Label the entries routed 'llm' in batches, up to three catalog topics
    per URL, storing each wave's labels before the next wave is called.

    A batch whose call failed or whose reply is unreadable stores [] for its
    URLs, unless ``retry_failed``, which leaves them pending. Returns the
    number of waves run.
    """
    run_at = run_at or run_time()
    topics = stores.read(spark, "topics")
    catalogs = LB.topic_catalog(topics).select("domain", "catalog")
    entries = routed.where(F.col("route") == "llm")
    batches = LB.batch_payloads(entries).join(_waves(entries, wave_batches), ["domain", "batch_id"])
    batches = checkpointed(batches.join(catalogs, "domain", "left").select(
        "domain", F.lit("assign").alias("stage"), "batch_id", "entries", "_wave",
        P.assign_prompt(F.col("domain"), F.col("catalog"), F.col("payload")).alias("prompt")
    ))
    last_wave = batches.agg(F.max("_wave")).first()[0]
    n_waves = 0 if last_wave is None else last_wave + 1
    if max_waves is not None:
        n_waves = min(n_waves, max_waves)
    # No two waves share a URL, so what is stored or answered now stays true for each of them.
    stored = checkpointed(stores.read(spark, "classifications").select("domain", "url").join(
        entries.select("domain", "url"), ["domain", "url"], "left_semi"))
    answered = logged_answers(batches, stores)
    for wave in range(n_waves):
        prompts = batches.where(F.col("_wave") == wave).drop("_wave")
        calls = call_and_log(prompts, stores, llm, concurrency, answered)
        labelled = RP.tag_scrolling(RP.merge_assignments(calls), sites)
        failed = checkpointed(RP.failed_batches(calls, "assign"))
        stores.record_failures(failed)
        if retry_failed:
            labelled = labelled.join(failed.select("domain", "batch_id"),
                                     ["domain", "batch_id"], "left_anti")
        fresh = checkpointed(RP.assign_topics_from_replies_rows(labelled, stored))
        ST.append_classifications(fresh, stores.classifications, run_at)
    return n_waves


def label_with_classifier(spark: SparkSession, routed: DataFrame, stores: LabellingStores,
                          run_at: dt.datetime | None = None) -> DataFrame:
    """Label entries routed 'model' with each site's local classifier: a saved
    model is reused as is; sites without one train on all stored model-call
    labels and save it. Sites with neither model nor examples stay unlabelled."""
    run_at = run_at or run_time()
    entries = routed.where(F.col("route") == "model").select("domain", "url", "title")
    stored = stores.read(spark, "classifications")
    entries = checkpointed(
        entries.join(stored.select("domain", "url"), ["domain", "url"], "left_anti"))
    sites_needing = entries.select("domain").distinct()
    if sites_needing.isEmpty():
        return entries.withColumn("topics", F.array().cast("array<string>")).limit(0)
    saved = CL.load_classifier(spark, stores.models)
    examples = CL.training_examples(stored).join(sites_needing, "domain", "left_semi")
    new = CL.train_missing(examples, saved)
    CL.save_classifier(new, stores.models)
    model = CL.load_classifier(spark, stores.models)
    preds = checkpointed(CL.predict_topics(model, entries)
                         .withColumn("label_source", F.lit("model")))
    ST.append_classifications(preds, stores.classifications, run_at)
    return preds


def classify_history(spark: SparkSession, history: DataFrame, sites: DataFrame,
                     stores: LabellingStores, llm: LLMFactory, wave_batches: int = 64,
                     max_waves: int | None = None, retry_failed: bool = False,
                     concurrency: int | None = None) -> DataFrame:
    """Label every unlabelled URL of each configured site, incrementally.

    Pending entries are routed once, at the start: batches within the site's
    budget go to the model wave by wave, the rest to the local classifier
    (trained after the model's labels are stored). ``max_waves`` stops the run
    early, as an interrupted run would. Returns the rows this run stored.
    """
    run_at = run_time()
    stored = stores.read(spark, "classifications")
    routed = checkpointed(LB.routed_entries(history, stored, sites))
    waves = assign_topics(spark, routed, sites, stores, llm, wave_batches, max_waves,
                          retry_failed, concurrency, run_at)
    finished = max_waves is None or waves < max_waves
    if finished:
        label_with_classifier(spark, routed, stores, run_at)
    return stores.read(spark, "classifications").where(F.col("classified_at") == F.lit(run_at))


def run_topic_labelling(spark: SparkSession, history: DataFrame, sites: DataFrame,
                        stores: LabellingStores, llm: LLMFactory, seed: str = "0",
                        concurrency: int | None = None) -> DataFrame:
    """For every configured site: discover, refine, then classify, each stage
    skipped where its stored output is already sufficient. Refinement failures
    are logged and leave that site's URLs pending until it has refined topics,
    as labels without a catalog would be stored for good. Returns per site the
    stored topic and label counts after the run."""
    discover_topics(spark, history, sites, stores, llm, seed, concurrency)
    try:
        refine_topics(spark, history, sites, stores, llm)
    except RefinementFailed as e:
        log.error("refinement failed: %s", e)
    refined = stores.read(spark, "topics").where("stage = 'refined'").select("domain").distinct()
    classify_history(spark, history, sites.join(refined, "domain", "left_semi"), stores, llm,
                     concurrency=concurrency)
    topics = stores.read(spark, "topics").groupBy("domain").agg(
        F.count(F.when(F.col("stage") == "discovered", 1)).alias("discovered_topics"),
        F.count(F.when(F.col("stage") == "refined", 1)).alias("refined_topics"))
    labels = stores.read(spark, "classifications").groupBy("domain").agg(
        F.count_distinct("url").alias("labelled_urls"))
    return (sites.select("domain").join(topics, "domain", "left").join(labels, "domain", "left")
            .na.fill(0))
