"""Lists of half-open ranges (low, high) of positions in an array, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGES = "array<struct<low:bigint,high:bigint>>"


def outside(items: Column, ranges: Column) -> Column:
    """The items whose positions lie in none of the sorted, disjoint ranges; null ranges are none."""
    none = F.array().cast("array<bigint>")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.coalesce(ranges["high"], none))
    stops = F.concat(F.coalesce(ranges["low"], none), F.array(F.size(items).cast("long")))
    return F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice(
        items, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))))


def covered(ranges: Column) -> Column:
    """Number of positions in disjoint ranges; null ranges are none."""
    return F.aggregate(F.coalesce(ranges, F.array().cast(RANGES)), F.lit(0).cast("long"),
                       lambda n, r: n + r["high"] - r["low"])
