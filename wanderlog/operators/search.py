"""Full-text search over the titles of visited pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.operators.classifier import title_tokens
from wanderlog.operators.ordering import top_k
from wanderlog.session import checkpointed

SEARCHES = ("laptop battery review", "recette pâtisserie", "ÉLECTION marché", "kettlebrook patch notes")
SATURATION = 1.2  # how soon further uses of a word in one title stop counting
LENGTH_WEIGHT = 0.75  # how much longer titles count less


def find_pages(history: DataFrame, searches: Sequence[str] = SEARCHES, best: int = 20) -> DataFrame:
    """The pages whose titles fit each search best: search, rank, url, title and score.

    A page is a URL with the title of its latest visit that has one. Titles score by BM25: rare words
    of the search count more, and so do short titles. Pages that hold none of its words are left out.

    Titles are tokenized where they lie. Only counts of the searched words are kept of each page,
    and texts only of pages that hold any.
    """
    spark = history.sparkSession
    wanted = checkpointed(
        spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
        .select("search", F.explode(F.array_distinct(title_tokens(F.col("search")))).alias("token")))
    words = F.array(*[F.lit(r["token"]) for r in wanted.select("token").distinct().collect()]).cast("array<string>")

    titled = F.when(F.col("title") != "", F.struct("datetime", "id"))
    pages = history.where(F.col("url").isNotNull()).groupBy("url").agg(F.max_by("title", titled).alias("title"))
    tokens = F.coalesce(title_tokens(F.col("title")), F.array().cast("array<string>"))
    uses = F.transform(F.array_intersect("tokens", words), lambda w: F.struct(
        w.alias("token"), F.size(F.filter("tokens", lambda t: t == w)).alias("tf")))
    hit = F.size("uses") > 0
    pages = checkpointed(pages.withColumn("tokens", tokens).withColumn("uses", uses).select(
        F.when(hit, F.col("url")).alias("url"), F.when(hit, F.col("title")).alias("title"),
        F.size("tokens").alias("len"), "uses"))

    sizes = pages.agg(F.count("*").alias("pages"), F.avg("len").alias("mean_len"))
    hits = pages.where(hit).select("url", "title", "len", F.inline("uses"))
    weights = hits.groupBy("token").agg(F.count("*").alias("df")).crossJoin(sizes).select(  # sizes is one row
        "token", "mean_len", F.log(1 + (F.col("pages") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    tf, length = F.col("tf"), F.col("len") / F.col("mean_len")
    part = F.col("idf") * (SATURATION + 1) * tf / (
        tf + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * length)
    scored = (hits.join(wanted.join(weights, "token"), "token").groupBy("search", "url")
              .agg(F.first("title").alias("title"), F.round(F.sum(part), 6).alias("score")))
    order = [F.col("score").desc(), F.col("url")]
    rank = F.row_number().over(Window.partitionBy("search").orderBy(*order))
    return top_k(scored, ["search"], order, best, salt=F.col("url")).select(
        "search", rank.alias("rank"), "url", "title", "score")
