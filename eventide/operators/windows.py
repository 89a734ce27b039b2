"""Time windows over tables and streams.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch.  A sliding window
of size ``s`` and slide ``d`` places each instant in ``s / d`` windows.  Rows with a
null time are in no window.  Window results always carry both bounds as
``window_start`` and ``window_end`` timestamps.

Grouping uses Spark's ``window`` expression, so the same code serves batch tables and
streams (where a watermark on the time column lets Spark close windows).  On tables the
plan is a single shuffle: the window ``Expand`` and a partial aggregate run before the
exchange, so a hot key is combined map-side.

Counts and sums in sliding windows of a table are taken once per pane, the stretch of one
slide.  Each window then adds up its panes, so what is shuffled doesn't grow with the number
of windows that a row is in.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import hms_utc, millis_to_timestamp


def with_window(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per (row, window containing its time): adds ``window_start``, ``window_end``."""
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn("_window", win)
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


def with_tumbling_window(df: DataFrame, size: str, event_ms: str = "event_ms") -> DataFrame:
    """Adds the tumbling window of a time in milliseconds, for any 64-bit number.

    ``window_last_ms`` is the window's last millisecond.  ``window_start`` and ``window_end``
    are null where they lie beyond the range of timestamps; no row is lost.
    """
    size_ms = pd.Timedelta(size) // pd.Timedelta(milliseconds=1)
    ms = F.col(event_ms)
    last = F.coalesce(F.try_add(ms, size_ms - 1 - F.pmod(ms, F.lit(size_ms))), F.lit(2**63 - 1))
    return df.withColumn("window_last_ms", last).withColumns(
        {
            "window_start": millis_to_timestamp(F.try_subtract(F.col("window_last_ms"), F.lit(size_ms - 1))),
            "window_end": millis_to_timestamp(F.try_add(F.col("window_last_ms"), F.lit(1))),
        }
    )


def window_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggs: dict[str, Column],
    size: str,
    slide: str | None = None,
) -> DataFrame:
    """Aggregate per window and keys: ``window_start, window_end, *keys, *aggs``."""
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(win.alias("_window"), *keys)
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .select(
            F.col("_window.start").alias("window_start"),
            F.col("_window.end").alias("window_end"),
            *keys,
            *aggs.keys(),
        )
    )


def _additive(df: DataFrame, time_col: str, keys: Sequence[str], name: str, agg: Column, size: str, slide: str | None) -> DataFrame:
    """A count or sum per window and keys, by panes where windows of a table overlap."""
    if not slide or df.isStreaming or not keys or pd.Timedelta(size) % pd.Timedelta(slide):
        return window_aggregate(df, time_col, keys, {name: agg}, size, slide)
    size_us, slide_us = (pd.Timedelta(length) // pd.Timedelta(microseconds=1) for length in (size, slide))
    panes = window_aggregate(df, time_col, keys, {name: agg}, slide)
    # One row per key and pane is moved.  The panes of a key then lie together, so its windows
    # are added up in place.
    pane = F.unix_micros("window_start")
    starts = F.explode(F.sequence(pane - (size_us - slide_us), pane, F.lit(slide_us)))
    sums = panes.repartition(*keys).select(starts.alias("_start"), *keys, name).groupBy("_start", *keys).agg(F.sum(name).alias(name))
    bounds = {"window_start": F.col("_start"), "window_end": F.col("_start") + size_us}
    return sums.select(*[F.timestamp_micros(us).alias(bound) for bound, us in bounds.items()], *keys, name)


def window_count(
    df: DataFrame, time_col: str, keys: Sequence[str], size: str, slide: str | None = None, name: str = "cnt"
) -> DataFrame:
    """Rows per window and keys, as ``name``."""
    return _additive(df, time_col, keys, name, F.count(F.lit(1)), size, slide)


def window_sum(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    value: str,
    size: str,
    slide: str | None = None,
    name: str = "total",
) -> DataFrame:
    """Sum of ``value`` per window and keys; null when every value in the group is null."""
    return _additive(df, time_col, keys, name, F.sum(value), size, slide)


def with_hms_bounds(df: DataFrame) -> DataFrame:
    """Add ``start_hms`` and ``end_hms``: the window bounds as ``HH:mm:ss`` in UTC."""
    return df.withColumn("start_hms", hms_utc(F.unix_millis("window_start"))).withColumn(
        "end_hms", hms_utc(F.unix_millis("window_end"))
    )


def record_text(key: Column, event_ms: Column) -> Column:
    """A record as ``(key,event_ms)|HH:mm:ss`` with the event time of day in UTC."""
    return F.concat(F.lit("("), key, F.lit(","), event_ms.cast("string"), F.lit(")|"), hms_utc(event_ms))


def _joined(order: Sequence[Column], text: Column) -> Column:
    """Aggregate: the group's ``text`` values in ``order``, with commas between them."""
    items = F.array_sort(F.collect_list(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], text.alias("_t"))))
    return F.array_join(F.transform(items, lambda r: r["_t"]), ", ")


def listing(order: Sequence[Column], text: Column) -> Column:
    """Aggregate: the group's ``text`` values in ``order``, as ``[a, b, ...]``.

    The items are collected with their ordering values and sorted once per group, so the
    listing is independent of the physical row order.
    """
    return F.concat(F.lit("["), _joined(order, text), F.lit("]"))


def list_records(records: DataFrame, groups: Sequence[str], slice_ms: int = 100) -> DataFrame:
    """``*groups, n_records, listing``: the event records of each group in order of arrival.

    ``groups`` are the key and its window.  Records that arrived within the same ``slice_ms``
    are sorted and joined to one text first, in whatever task.  A hot window is then put
    together from few ordered slices; its records are never sorted in one task.
    """
    text = record_text(F.col("key"), F.col("event_ms"))
    arrived = F.unix_millis("arrival_ts")
    slices = records.groupBy(*groups, (arrived - F.pmod(arrived, F.lit(slice_ms))).alias("_slice")).agg(
        F.count(F.lit(1)).alias("n_records"), _joined([F.col("arrival_ts"), F.col("line_id")], text).alias("_text")
    )
    return slices.groupBy(*groups).agg(
        F.sum("n_records").alias("n_records"), listing([F.col("_slice")], F.col("_text")).alias("listing")
    )
