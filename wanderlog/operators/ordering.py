"""Positions in a total order without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_numbers(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                bucket: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_by``
    when ordered by ``order_by``.

    ``bucket`` must be a coarse key that never decreases along the order (for
    example ``id div 65536`` when ordering by ``id``). Rows are counted per
    bucket in a small aggregate, an exclusive prefix sum over that count table
    gives each bucket its offset, and ``row_number`` runs per bucket. A group
    with a third of all rows is therefore spread over many tasks, where
    ``row_number().over(Window.partitionBy(group))`` would put it in one.
    ``partition_by`` columns must be non-NULL.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*partition_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*partition_by).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*partition_by, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
    return (keyed.join(offsets, [*partition_by, "_bucket"], "inner")
            .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_offset"))


def id_bucket(column: str = "id", width: int = 1 << 16) -> Column:
    """A bucket for ordering by an integer column."""
    return F.floor(F.col(column) / F.lit(width)).cast("bigint")


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          salt: Column, spread: int = 16) -> DataFrame:
    """The first ``k`` rows of each group under a total order ``order_by``.

    Two rounds: each (group, hash(salt) mod spread) slice keeps its own first
    k, then each group keeps the first k of those candidates. A hot group is
    ranked by ``spread`` tasks at once, and the second round sees at most
    ``spread * k`` rows per group. Exact when ``order_by`` is a total order.
    """
    sliced = df.withColumn("_slice", F.pmod(F.hash(salt), F.lit(spread)))
    first = Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
    candidates = (sliced.withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_r", "_slice"))
    second = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (candidates.withColumn("_r", F.row_number().over(second))
            .where(F.col("_r") <= k).drop("_r"))
