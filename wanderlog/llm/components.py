"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlog.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node and component.

    links has two columns of node ids; rows with a null or with twice the same node are
    ignored. In each round every node's larger neighbours, then its smaller ones, are linked
    to the smallest node next to it, until the links are stars. The rounds grow with the
    logarithm of the longest path; each is written to the checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                         .where("high > low").distinct())
    state = None
    while True:
        links = checkpointed(_to_smallest(_larger_to_smallest(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("of"), F.least("node", "least").alias("least"))
    return (both.where("other > node").join(smallest, F.col("node") == F.col("of"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest.withColumnRenamed("high", "of"), F.col("high") == F.col("of")).where(
        "low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()
