"""Joins whose smaller side goes to all tasks only while it is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlog.session import checkpointed

BROADCAST_IDS = 1_000_000
BROADCAST_RANGES = 1_000_000


def select_ids(rows: DataFrame, column: str, ids: DataFrame, *, keep: bool = True) -> DataFrame:
    """The rows whose id is among the ids, or with keep=False the others (nulls included).

    ids has one column. Up to BROADCAST_IDS of them are broadcast, so wide rows stay where
    they are; more are joined by a shuffle.
    """
    wanted = checkpointed(ids.select(F.col(ids.columns[0]).alias("wanted_id")).distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return rows.join(wanted, rows[column] == wanted["wanted_id"], "left_semi" if keep else "left_anti")


def with_few_ranges(table: DataFrame, column: str = "ranges") -> DataFrame:
    """The table, marked to be broadcast if its lists hold at most BROADCAST_RANGES ranges in all."""
    table = checkpointed(table)
    total = table.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_RANGES else table
