"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
# Largest magnitude of epoch milliseconds that fits a microsecond timestamp.
_MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the Unix epoch (truncating sub-millisecond digits)."""
    return F.unix_millis(ts)


def millis_to_timestamp(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond value; null where it is out of timestamp range."""
    return F.when(ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def difference(a: Column, b: Column) -> Column:
    """``a - b`` for 64-bit numbers; a result beyond 64 bits becomes the nearest number within."""
    beyond = F.when(a > b, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    return F.coalesce(F.try_subtract(a, b), F.when(a.isNotNull() & b.isNotNull(), beyond))


def hms_utc(ms: Column) -> Column:
    """Time of day in UTC as ``HH:mm:ss`` for epoch milliseconds (also before 1970)."""
    of_day = F.pmod(ms, F.lit(_MS_PER_DAY))
    hours = F.floor(of_day / 3_600_000)
    minutes = F.floor(of_day / 60_000) % 60
    seconds = F.floor(of_day / 1_000) % 60
    return F.format_string("%02d:%02d:%02d", hours, minutes, seconds)
