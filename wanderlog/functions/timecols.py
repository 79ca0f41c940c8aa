"""Column expressions over visit times and gaps (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Default bound, in seconds, between '3 min to 20 min' and '>20 min'. The
# labels say 20 minutes while the bound is 200; 1200 gives the label's intent.
LONG_GAP = 12000


def _epoch_offset(ts: Column) -> Column:
    """Exact seconds since the epoch, with the microsecond fraction, as a decimal.

    Subtracting the epoch gives a day-time interval, which is independent of
    the session time zone (unlike casting a zone-less time to TIMESTAMP).
    """
    return (ts - F.expr(EPOCH_NTZ)).cast("decimal(24,6)")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zone-less timestamp, the fraction dropped."""
    return F.floor(_epoch_offset(ts)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Epoch microseconds of a zone-less timestamp, exactly."""
    return (_epoch_offset(ts) * 1_000_000).cast("bigint")


def epoch_micros_to_ntz(micros: Column) -> Column:
    """1970-01-01 00:00:00 plus ``micros`` microseconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def gap_category(seconds: Column, long_gap: int = LONG_GAP) -> Column:
    """Named range of the seconds since the previous visit; NULL is '>20 min'."""
    return (F.when(seconds <= 15, "<15 seconds")
            .when(seconds <= 60, "15-60 seconds")
            .when(seconds <= 180, "1 min to 3 min")
            .when(seconds < long_gap, "3 min to 20 min")
            .otherwise(">20 min"))


def attention_span(seconds: Column, long_gap: int = LONG_GAP) -> Column:
    """Quick switching, sustained engagement or a session break; NULL breaks."""
    return (F.when(seconds <= 60, "Quick Switching")
            .when(seconds <= long_gap, "Sustained Engagement")
            .otherwise("Session Break"))


def day_of_week(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday, read from the time as stored."""
    return (F.dayofweek(ts) - 1).cast("int")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def time_of_day(ts: Column) -> Column:
    """Morning 7-11, Lunch 12-14, Afternoon 15-18, Evening 19-23, else Night."""
    h = F.hour(ts)
    return (F.when(h.between(7, 11), "Morning")
            .when(h.between(12, 14), "Lunch")
            .when(h.between(15, 18), "Afternoon")
            .when(h.between(19, 23), "Evening")
            .otherwise("Night"))
