"""The local topic classifier: TF-IDF over titles, one logistic model per label.

Labels the model-call budget cannot cover come from a classifier trained per
site on that site's language-model labels. Everything here is a DataFrame
job; only the solver runs in Python, inside ``applyInPandas``, on one
bounded group per site.

A model is three tables keyed by ``domain``:
- ``vocab``: term, idf (the site's 20,000 most frequent terms);
- ``labels``: label, kind ('model' for a fitted label, 'always' for a label
  every training example holds, 'never' would have no examples);
- ``weights``: label, term, weight, with term '' holding the intercept.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wanderlog.functions import logistic
from wanderlog.functions.timecols import epoch_micros
from wanderlog.operators.ordering import top_k
from wanderlog.session import checkpointed
from wanderlog.sources.sinks import append_rows, read_parquet_table

MAX_TERMS = 20_000
MAX_ITER = 1_000
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
NONE_LABEL = "None"


def title_tokens(title: Column) -> Column:
    """The words of two or more letters, digits or underscores of a lower-cased title."""
    return F.regexp_extract_all(F.lower(title), F.lit(TOKEN_PATTERN), 0)


def title_terms(title: Column) -> Column:
    """Unigrams and adjacent-token bigrams of a lower-cased title."""
    tokens = title_tokens(title)
    n_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.transform(F.slice(tokens, 1, n_pairs),
                          lambda x, i: F.concat(x, F.lit(" "), F.element_at(tokens, i + 2)))
    return F.concat(tokens, bigrams)


def training_examples(classifications: DataFrame) -> DataFrame:
    """Model-labelled rows with a title and labels, one per (domain, url):
    the latest wins, ties by the smallest label list."""
    rows = classifications.where(
        (F.col("label_source") == "llm") & (F.size("topics") > 0) & F.col("title").isNotNull()
        & F.col("url").isNotNull())
    order = F.struct((-epoch_micros(F.col("classified_at"))).alias("t"), F.col("topics"))
    best = F.min_by(F.struct("title", "topics"), order)
    return (rows.groupBy("domain", "url").agg(best.alias("_b"))
            .select("domain", "url", "_b.title", "_b.topics"))


def label_sets(examples: DataFrame) -> DataFrame:
    """Per domain: each distinct label, its 0-based code-point rank, and how
    many examples hold it (``n_with``) out of ``n_examples``."""
    n = examples.groupBy("domain").agg(F.count(F.lit(1)).alias("n_examples"))
    held = (examples.select("domain", "url", F.explode(F.array_distinct("topics")).alias("label"))
            .groupBy("domain", "label").agg(F.count(F.lit(1)).alias("n_with")))
    w = Window.partitionBy("domain").orderBy("label")
    return (held.join(n, "domain")
            .withColumn("label_index", (F.row_number().over(w) - 1).cast("int")))


def binarize_labels(examples: DataFrame) -> DataFrame:
    """One 0/1 indicator per (example, label of its domain's label set).

    A site's label set is the small list of labels its language-model replies
    used, so this is a join against a per-site dimension table.
    """
    labels = label_sets(examples).select("domain", "label", "label_index")
    pairs = examples.select("domain", "url", "topics").join(labels, "domain")
    return pairs.select("domain", "url", "label", "label_index",
                        F.array_contains("topics", F.col("label")).cast("int").alias("indicator"))


def dealt_by_url(rows: DataFrame) -> DataFrame:
    """The rows dealt out by site and URL over all shuffle partitions.

    Each title becomes many rows of terms. Rows that an earlier step left together by site would
    all grow in one task, and so would few bytes of titles that adaptive execution packs together.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "domain", "url")


def term_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count of each term in each row's title."""
    terms = rows.select(*keys, F.explode(title_terms(F.col("title"))).alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(examples: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Per domain: the ``max_terms`` most frequent terms (ties by term) and
    their smoothed idf  ln((1 + n) / (1 + df)) + 1."""
    counts = term_counts(examples, ["domain", "url"])
    stats = counts.groupBy("domain", "term").agg(
        F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = top_k(stats, ["domain"], [F.col("total").desc(), F.col("term").asc()], max_terms,
                salt=F.col("term"))
    n = examples.groupBy("domain").agg(F.count(F.lit(1)).alias("_n"))
    idf = F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1
    return top.join(n, "domain").select("domain", "term", idf.alias("idf"))


def tfidf(rows: DataFrame, vocab: DataFrame, keys: list[str], name: str = "term") -> DataFrame:
    """L2-normalised tf * idf over the vocabulary, one row per non-zero term, which the
    vocabulary's column ``name`` stands for."""
    counts = dealt_by_url(term_counts(rows, keys).join(vocab, ["domain", "term"]))
    raw = counts.select(*keys, name, (F.col("tf") * F.col("idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, name, (F.col("_w") / norm).alias("weight")).where("weight != 0")


def tfidf_features(examples: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    return tfidf(examples, vocabulary(examples, max_terms), ["domain", "url"])


@dataclass
class TopicModel:
    vocab: DataFrame
    labels: DataFrame
    weights: DataFrame


WEIGHT_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType()),
])
FITTED = "domain string, label string, term_no int, weight double"


def train_topic_classifier(examples: DataFrame, max_terms: int = MAX_TERMS) -> TopicModel:
    """One independent logistic model per (domain, label) held by some but not
    all examples.

    An example travels once, as one row with all its features, and all labels
    of a site are fitted on the same matrix in one task. Its memory grows with
    the site's examples, which the labelling budget (``llm_limit``) bounds.
    Terms travel as their numbers in the site's vocabulary, so a title of 20
    words takes about 0.5 KB.

    The vocabulary and features feed both the fits and the saved model, so
    they are checkpointed once. Sites are spread over at least as many tasks as
    the cluster has cores (adaptive execution would otherwise pack the small
    shuffle into one task and run the fits one after another).
    """
    spark = examples.sparkSession
    examples = checkpointed(dealt_by_url(examples))
    in_order = Window.partitionBy("domain").orderBy("term")
    numbered = checkpointed(vocabulary(examples, max_terms).withColumn("term_no", F.row_number().over(in_order)))
    vocab = numbered.drop("term_no")
    feats = (tfidf(examples, numbered, ["domain", "url"], "term_no").groupBy("domain", "url")
             .agg(F.collect_list(F.struct("term_no", "weight")).alias("_f")))
    kinds = checkpointed(label_sets(examples).select(
        "domain", "label", F.when(F.col("n_with") == F.col("n_examples"), "always")
        .otherwise("model").alias("kind")))
    design = examples.join(feats, ["domain", "url"], "left").select(
        "domain", "topics", F.coalesce("_f.term_no", F.array().cast("array<int>")).alias("terms"),
        F.coalesce("_f.weight", F.array().cast("array<double>")).alias("weights"))
    n = spark.sparkContext.defaultParallelism
    fitted = design.repartition(n, "domain").groupBy("domain").applyInPandas(
        lambda site: logistic.fit_site(site, MAX_ITER), FITTED)
    weights = checkpointed(fitted).join(numbered, ["domain", "term_no"], "left").select(
        "domain", "label", F.coalesce("term", F.lit("")).alias("term"), "weight")
    return TopicModel(vocab=vocab, labels=kinds, weights=checkpointed(weights))


def predict_topics(model: TopicModel, entries: DataFrame) -> DataFrame:
    """Labels for entries (domain, url, title) of domains with fitted weights:
    in code-point order, each label whose margin is positive, plus the labels
    every training example held. A NULL or empty title gives ['None'].

    A term meets its weights of all labels at once, and these are added up where all terms of
    a URL are together: no task holds a sum per URL and label of a frequent term."""
    modelled = model.weights.select("domain").distinct()
    rows = checkpointed(dealt_by_url(entries.join(F.broadcast(modelled), "domain", "left_semi")))
    feats = tfidf(rows, model.vocab, ["domain", "url"])
    w = model.weights.where(F.col("term") != "").groupBy("domain", "term").agg(
        F.collect_list(F.struct("label", F.col("weight").alias("_wt"))).alias("_w"))
    b = model.weights.where(F.col("term") == "").select("domain", "label",
                                                         F.col("weight").alias("_b"))
    weighted = dealt_by_url(feats.join(w, ["domain", "term"]).select("domain", "url", "weight", "_w"))
    dots = (weighted.select("domain", "url", "weight", F.inline("_w"))
            .groupBy("domain", "url", "label").agg(F.sum(F.col("weight") * F.col("_wt")).alias("_dot"))
            .join(b, ["domain", "label"]))
    per_entry = dots.groupBy("domain", "url").agg(
        F.collect_list("label").alias("_touched"),
        F.collect_list(F.when(F.col("_b") + F.col("_dot") > 0, F.col("label"))).alias("_pos"))
    site = model.labels.join(b, ["domain", "label"], "left").groupBy("domain").agg(
        F.collect_list(F.when(F.col("kind") == "always", F.col("label"))).alias("_always"),
        F.collect_list(F.when(F.col("_b") > 0, F.col("label"))).alias("_pos_b"))
    out = rows.join(per_entry, ["domain", "url"], "left").join(site, ["domain"], "left")
    untouched = F.filter(F.col("_pos_b"), lambda l: ~F.coalesce(
        F.array_contains(F.col("_touched"), l), F.lit(False)))
    labels = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.col("_pos"), F.array().cast("array<string>")), untouched,
        F.coalesce(F.col("_always"), F.array().cast("array<string>")))))
    no_title = F.col("title").isNull() | (F.col("title") == "")
    return out.select("domain", "url", "title",
                      F.when(no_title, F.array(F.lit(NONE_LABEL))).otherwise(labels).alias("topics"))


def save_classifier(model: TopicModel, path: str) -> None:
    """Persist the model's three tables under ``path``, partitioned by site.

    Sites already saved keep their files (models are never retrained). The
    sites are listed as complete last, under this save's own id, so rows that a
    stopped save leaves behind are never read."""
    save = F.lit(uuid.uuid4().hex).alias("save_id")
    for name, df in (("vocab", model.vocab), ("labels", model.labels), ("weights", model.weights)):
        append_rows(df.select("*", save), f"{path}/{name}", partition_by=("domain",))
    append_rows(model.labels.select("domain", save).distinct(), f"{path}/complete")


MODEL_SCHEMAS = {
    "vocab": T.StructType([T.StructField("domain", T.StringType()),
                           T.StructField("term", T.StringType()),
                           T.StructField("idf", T.DoubleType())]),
    "labels": T.StructType([T.StructField("domain", T.StringType()),
                            T.StructField("label", T.StringType()),
                            T.StructField("kind", T.StringType())]),
    "weights": WEIGHT_SCHEMA,
}


def load_classifier(spark, path: str) -> TopicModel:
    """The completely saved models (empty tables when nothing is saved at ``path``)."""
    save_id = T.StructField("save_id", T.StringType())
    complete = read_parquet_table(
        spark, f"{path}/complete", T.StructType([T.StructField("domain", T.StringType()), save_id]))
    saves = complete.groupBy("domain").agg(F.min("save_id").alias("save_id"))
    parts = {}
    for name, schema in MODEL_SCHEMAS.items():
        rows = read_parquet_table(spark, f"{path}/{name}", T.StructType([*schema.fields, save_id]))
        parts[name] = rows.join(saves, ["domain", "save_id"], "left_semi").select(*schema.fieldNames())
    return TopicModel(**parts)


def train_missing(examples: DataFrame, saved: TopicModel, max_terms: int = MAX_TERMS) -> TopicModel:
    """Train only sites without a saved model; a saved model is reused as is."""
    have = saved.labels.select("domain").distinct()
    return train_topic_classifier(examples.join(have, "domain", "left_anti"), max_terms)


def evaluate_topic_classifier(examples: DataFrame, folds: int = 4) -> DataFrame:
    """How well each site's classifier finds the labels of titles it was not trained on.

    An example's fold is the first hexadecimal digit of the MD5 of its URL, modulo ``folds``.
    Each fold of a site is predicted by a model trained on the site's other folds alone: its
    vocabulary, idf, labels and weights. All these models are trained together, under names made of
    the fold left out and the site. Per domain and label: n_positive, true_positives,
    false_positives, precision, recall and f1, each NULL when its divisor is 0.
    """
    digit = F.conv(F.substring(F.md5(F.col("url").cast("binary")), 1, 1), 16, 10).cast("int")
    examples = checkpointed(examples.withColumn("_fold", digit % folds))
    name = F.concat(F.col("_out").cast("string"), F.lit(" "), "domain")
    others = examples.withColumn("_out", F.explode(F.array(*map(F.lit, range(folds))))).where("_out != _fold")
    model = train_topic_classifier(others.select(name.alias("domain"), "url", "title", "topics"))
    unseen = examples.withColumn("_out", F.col("_fold")).select(name.alias("domain"), "url", "title")
    predicted = predict_topics(model, unseen).select(
        F.substring_index("domain", " ", 1).cast("int").alias("_fold"), "domain", "url", F.col("topics").alias("_found"))
    predicted = predicted.withColumn("domain", F.expr("substring(domain, length(_fold) + 2)"))

    held = binarize_labels(examples).join(predicted.drop("_fold"), ["domain", "url"], "left")
    is_found = F.coalesce(F.array_contains("_found", F.col("label")), F.lit(False))
    counts = held.groupBy("domain", "label").agg(
        F.sum("indicator").alias("n_positive"),
        F.count_if(is_found & (F.col("indicator") == 1)).alias("true_positives"),
        F.count_if(is_found & (F.col("indicator") == 0)).alias("false_positives"))
    n, hits, misses = (F.col(c) for c in ("n_positive", "true_positives", "false_positives"))

    def ratio(part: Column, whole: Column) -> Column:
        return part / F.nullif(whole, F.lit(0))

    return counts.select("*", ratio(hits, hits + misses).alias("precision"), ratio(hits, n).alias("recall"),
                         ratio(2 * hits, n + hits + misses).alias("f1"))
