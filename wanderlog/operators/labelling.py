"""Table operators that prepare and budget topic labelling per configured site.

``sites`` is the per-site settings table (``topic_domains``): one row per site
with its scrolling patterns, model-call budget (``llm_limit``), batch sizes and
discovery sample cap. It is small and fixed, so joins against it are left to
the planner, which broadcasts it from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.functions.urls import domain_token
from wanderlog.operators.ordering import id_bucket, row_numbers
from wanderlog.session import checkpointed

ENTRY_JSON_OPTIONS = {"ignoreNullFields": "false"}


def history_for_domains(history: DataFrame, sites: DataFrame) -> DataFrame:
    """Visits whose ``domain`` equals a configured site exactly (case-sensitive)."""
    configured = sites.select("domain").distinct()
    return history.join(configured, "domain", "left_semi").select("id", "domain", "title", "url")


def first_entry_per_url(visits: DataFrame) -> DataFrame:
    """One entry per (domain, url): the title of the lowest-id visit.

    ``min_by`` aggregates map-side, so a hot site or URL costs one partial
    row per task rather than a shuffle of all its visits.
    """
    return (visits.where(F.col("url").isNotNull()).groupBy("domain", "url")
            .agg(F.min_by("title", "id").alias("title"), F.min("id").alias("first_id")))


def unclassified_entries(entries: DataFrame, classifications: DataFrame) -> DataFrame:
    """Entries whose (domain, url) has no stored labels yet."""
    labelled = classifications.where(F.col("url").isNotNull()).select("domain", "url")
    return entries.join(labelled, ["domain", "url"], "left_anti")


def pending_entries(history: DataFrame, classifications: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct unlabelled URLs of configured sites, each with its first visit."""
    return unclassified_entries(first_entry_per_url(history_for_domains(history, sites)),
                                classifications)


def classified_url_count(classifications: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct labelled URLs per configured site; 0 when none."""
    counts = (classifications.where(F.col("url").isNotNull()).groupBy("domain")
              .agg(F.count_distinct("url").alias("url_count")))
    return (sites.select("domain").join(counts, "domain", "left")
            .select("domain", F.coalesce("url_count", F.lit(0)).cast("bigint").alias("url_count")))


def _limit_value(col: str = "sample_limit"):
    """A sample cap, where NULL or 0 mean no cap."""
    return F.when(F.col(col) > 0, F.col(col))


def domains_needing_topics(history: DataFrame, topics: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: visits available, stored topic rows, and whether discovery
    (fewer discovered rows than max(1, entries div discovery_batch)) or
    refinement (fewer than 3 refined rows) still has to run."""
    visits = history_for_domains(history, sites).groupBy("domain").agg(
        F.count(F.lit(1)).alias("_visits"))
    stored = topics.groupBy("domain").agg(
        F.count(F.when(F.col("stage") == "discovered", 1)).alias("discovered_rows"),
        F.count(F.when(F.col("stage") == "refined", 1)).alias("refined_rows"))
    cfg = sites.select("domain", "discovery_batch", _limit_value().alias("_cap"))
    out = cfg.join(visits, "domain", "left").join(stored, "domain", "left")
    n = F.coalesce("_visits", F.lit(0))
    entries = F.when(F.col("_cap").isNotNull(), F.least(n, F.col("_cap"))).otherwise(n)
    out = out.select(
        "domain", entries.cast("bigint").alias("entries"),
        F.coalesce("discovered_rows", F.lit(0)).cast("bigint").alias("discovered_rows"),
        F.coalesce("refined_rows", F.lit(0)).cast("bigint").alias("refined_rows"),
        "discovery_batch")
    wanted = F.greatest(F.lit(1), F.floor(F.col("entries") / F.col("discovery_batch")))
    return out.select("domain", "entries", "discovered_rows", "refined_rows",
                      (F.col("discovered_rows") < wanted).alias("needs_discovery"),
                      (F.col("refined_rows") < 3).alias("needs_refinement"))


def first_topic_per_name(topics: DataFrame) -> DataFrame:
    """Earliest definition of each discovered topic name per site: lowest
    batch, then earliest stored, then smallest description (NULL last)."""
    found = topics.where(F.col("stage") == "discovered")
    order = F.struct("batch_id", "created_at", F.col("description").isNull(), "description")
    best = F.min_by(F.struct("batch_id", "description", "example_domains", "example_titles"), order)
    return (found.groupBy("domain", "topic_name").agg(best.alias("_t"))
            .select("domain", "topic_name", "_t.batch_id", "_t.description",
                    "_t.example_domains", "_t.example_titles"))


def entry_ranks(entries: DataFrame) -> DataFrame:
    """Position of each pending entry within its site, ordered by first visit."""
    return row_numbers(entries, ["domain"], ["first_id", "url"], id_bucket("first_id"),
                       name="_pos")


def batch_ids(entries: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign entry k (from 0, by first visit) of a site to batch k div classify_batch.

    The entries are materialised once: numbering reads them twice (bucket
    counts, then rows), and recomputing them would scan the visits again.
    """
    entries = checkpointed(entries)
    ranked = entry_ranks(entries).join(sites.select("domain", "classify_batch"), "domain")
    return ranked.withColumn(
        "batch_id", F.floor((F.col("_pos") - 1) / F.col("classify_batch")).cast("bigint"))


def batch_payloads(batched: DataFrame) -> DataFrame:
    """One row per (domain, batch_id): the entries in order as an array of
    (title, url), their count, and the same list as a JSON array (NULL titles
    written as null).

    Groups hold one batch each, so the collected lists are bounded by the
    batch size.
    """
    items = F.sort_array(F.collect_list(F.struct("_pos", "title", "url")))
    grouped = batched.groupBy("domain", "batch_id").agg(items.alias("_items"))
    entries = F.transform("_items", lambda x: F.struct(x["title"].alias("title"),
                                                       x["url"].alias("url")))
    return grouped.select("domain", "batch_id", F.size("_items").cast("int").alias("n_entries"),
                          entries.alias("entries"),
                          F.to_json(entries, ENTRY_JSON_OPTIONS).alias("payload"))


def batch_entries(history: DataFrame, classifications: DataFrame, sites: DataFrame) -> DataFrame:
    """Pending entries of every site grouped into serialised labelling batches."""
    batched = batch_ids(pending_entries(history, classifications, sites), sites)
    return batch_payloads(batched).select("domain", "batch_id", "n_entries", "payload")


def routed_entries(history: DataFrame, classifications: DataFrame, sites: DataFrame) -> DataFrame:
    """Pending entries with their batch and route: batch b of a site goes to
    the language model iff done + b * classify_batch < llm_limit, where done is
    the site's count of labelled URLs; the budget may be overshot by at most
    one batch. The rest go to the local classifier."""
    batched = batch_ids(pending_entries(history, classifications, sites), sites)
    done = classified_url_count(classifications, sites)
    cfg = sites.select("domain", "llm_limit").join(done, "domain")
    routed = batched.join(cfg, "domain")
    under = F.col("url_count") + F.col("batch_id") * F.col("classify_batch") < F.col("llm_limit")
    return routed.select("domain", "url", "title", "first_id", "batch_id", "_pos",
                         F.when(under, "llm").otherwise("model").alias("route"))


def route_by_budget(history: DataFrame, classifications: DataFrame, sites: DataFrame) -> DataFrame:
    """Route of every pending entry: 'llm' within the site's budget, else 'model'."""
    return routed_entries(history, classifications, sites).drop("_pos")


def topic_catalog(topics: DataFrame, style: str = "json") -> DataFrame:
    """Per site with refined topics: the topics ordered by name then
    description (NULL last), as a JSON array of {name, description}
    (``style="json"``) or as blocks numbered from 1 (``style="numbered"``)."""
    refined = topics.where(F.col("stage") == "refined")
    items = F.sort_array(F.collect_list(F.struct(
        "topic_name", F.col("description").isNull().alias("_nodesc"), "description")))
    grouped = refined.groupBy("domain").agg(items.alias("_items"))
    if style == "numbered":
        blocks = F.transform("_items", lambda x, i: F.concat(
            (i + 1).cast("string"), F.lit(". "), x["topic_name"], F.lit("\n   "),
            F.coalesce(x["description"], F.lit(""))))
        catalog = F.array_join(blocks, "\n\n")
    elif style == "json":
        entries = F.transform("_items", lambda x: F.struct(x["topic_name"].alias("name"),
                                                           x["description"].alias("description")))
        catalog = F.to_json(entries, ENTRY_JSON_OPTIONS)
    else:
        raise ValueError(f"unknown catalog style {style!r}")
    return grouped.select("domain", F.size("_items").cast("int").alias("n_topics"),
                          catalog.alias("catalog"))


def limit_entries(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, the visits with the lowest ids, at most ``sample_limit``
    (NULL or 0: all of them)."""
    capped = visits.join(sites.select("domain", _limit_value().alias("_cap")), "domain")
    uncapped = capped.where(F.col("_cap").isNull()).drop("_cap")
    ranked = row_numbers(capped.where(F.col("_cap").isNotNull()), ["domain"], ["id"],
                         id_bucket("id"), name="_pos")
    kept = ranked.where(F.col("_pos") <= F.col("_cap")).drop("_cap", "_pos")
    return uncapped.unionByName(kept).select("id", "domain", "title", "url")


def shuffle_entries(visits: DataFrame, seed: str = "0") -> DataFrame:
    """A reproducible random order per site: by md5(seed || ':' || id), then id.

    The order depends only on the seed and the id, never on partitioning; the
    first hex digits of the hash serve as the counting bucket.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    keyed = visits.withColumn("_h", h)
    ranked = row_numbers(keyed, ["domain"], ["_h", "id"], F.substring("_h", 1, 4), name="rank")
    return ranked.drop("_h")


def domain_tokens(sites: DataFrame, suffix: str | None = None) -> DataFrame:
    return sites.select("domain", domain_token(F.col("domain"), suffix).alias("token"))


def read_topics(topics: DataFrame, sites: DataFrame, domain: str | None = None) -> DataFrame:
    """Refined topics of configured sites (optionally one site), repeats kept."""
    refined = topics.where(F.col("stage") == "refined")
    if domain is not None:
        refined = refined.where(F.col("domain") == domain)
    configured = sites.select("domain").distinct()
    return refined.join(configured, "domain", "left_semi").select(
        "domain", "topic_name", "description")


# Labels that every site may use besides its refined topics.
GENERAL_LABELS = ("None", "Other", "Scrolling")


def _loosely(name: Column) -> Column:
    """A name without case and surrounding white space."""
    return F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", "")


def label_spellings(labelled: DataFrame, topics: DataFrame) -> DataFrame:
    """Each label used on a site that is none of the site's names: domain, label, name.

    Names are the site's refined topics and GENERAL_LABELS. ``name`` is the one that equals
    the label apart from case and surrounding white space (the first in code-point order), or
    NULL if there is none.
    """
    used = labelled.select("domain", F.explode("topics").alias("label")).where("label IS NOT NULL").distinct()
    general = used.select("domain", F.explode(F.array(*map(F.lit, GENERAL_LABELS))).alias("name"))
    names = topics.where("stage = 'refined'").select("domain", F.col("topic_name").alias("name")).union(general).distinct()
    exact = names.withColumnRenamed("name", "label")
    loose = names.groupBy("domain", _loosely(F.col("name")).alias("_key")).agg(F.min("name").alias("name"))
    return (used.join(exact, ["domain", "label"], "left_anti").withColumn("_key", _loosely(F.col("label")))
            .join(loose, ["domain", "_key"], "left").select("domain", "label", "name"))


def align_topic_labels(labelled: DataFrame, spellings: DataFrame) -> DataFrame:
    """The labelled rows with their ``topics`` in the spelling of ``label_spellings``.

    Labels without a name stay. A label that is then repeated in its list keeps its first place.
    Only rewritten labels travel with a site, and they are few.
    """
    renamed = spellings.where("name IS NOT NULL").groupBy(F.col("domain").alias("_site")).agg(
        F.map_from_entries(F.collect_list(F.struct("label", "name"))).alias("_names"))
    topics = F.transform("topics", lambda label: F.coalesce(F.try_element_at("_names", label), label))
    return labelled.join(renamed, F.col("domain") == F.col("_site"), "left").select(
        *[F.array_distinct(topics).alias(c) if c == "topics" else c for c in labelled.columns])
