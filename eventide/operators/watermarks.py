"""Watermarks and late data, as exact table computations.

A watermark says "no record older than this is still expected".  A window
``[start, end)`` closes once the watermark reaches ``end - 1 ms``; a record is late for
a window that has already closed when it arrives, and it still counts in any of its
windows that is open.  Lateness is therefore decided per (record, window) pair, never
per record alone.

Three watermark policies are supported:

* clock: the watermark is the processing clock at arrival, optionally minus a lag;
* bounded disorder: the largest event time seen so far (over all keys and inputs, in
  arrival order, starting at 0) minus a delay;
* multiple inputs: each input has its own watermark and the combined one is the minimum.

The bounded-disorder watermark needs a running maximum over the whole input in
arrival order, computed with :func:`eventide.operators.scan.ordered_scan`, so that no
task ever holds more than one range of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import SCAN_COLUMNS, ordered_scan
from eventide.operators.windows import with_tumbling_window, with_window

ARRIVAL_ORDER = ("arrival_ts", "line_id")


def closed_by(window_end: Column, watermark_ms: Column) -> Column:
    """True when a window ending at ``window_end`` is closed under ``watermark_ms``."""
    return F.unix_millis(window_end) - 1 <= watermark_ms


def bounded_disorder_watermark(
    records: DataFrame,
    delay_ms: int = 10_000,
    event_ms: str = "event_ms",
    order_by: Sequence[str] = ARRIVAL_ORDER,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add the bounded-disorder watermark seen by each record in arrival order.

    * ``max_event_ms``: largest event time of this and all earlier records, at least 0;
    * ``watermark_ms``: ``max_event_ms - delay_ms``, the watermark after this record;
    * ``watermark_before_ms``: the watermark in force when the record arrives, from the
      earlier records only (``-delay_ms`` for the first record).
    """
    scanned = ordered_scan(records, list(order_by), event_ms, num_ranges=num_ranges)
    return (
        scanned.withColumn("max_event_ms", F.greatest(F.col("scan_max"), F.lit(0).cast("bigint")))
        .withColumn("watermark_ms", F.col("max_event_ms") - F.lit(delay_ms))
        .withColumn(
            "watermark_before_ms",
            F.greatest(F.coalesce(F.col("scan_prev_max"), F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))
            - F.lit(delay_ms),
        )
        .drop(*SCAN_COLUMNS)
    )


def flag_late_tumbling(
    records: DataFrame,
    size: str = "3 seconds",
    delay_ms: int = 10_000,
    num_ranges: int | None = None,
) -> DataFrame:
    """Flag each record that arrives after its tumbling event-time window has closed.

    Adds ``window_start``, ``window_end``, ``window_last_ms`` (see
    :func:`eventide.operators.windows.with_tumbling_window`), ``watermark_ms`` (the watermark
    in force when the record arrives) and ``is_late``.
    """
    marked = bounded_disorder_watermark(records, delay_ms, num_ranges=num_ranges)
    return (
        with_tumbling_window(marked, size)
        .withColumn("is_late", F.col("window_last_ms") <= F.col("watermark_before_ms"))
        .drop("max_event_ms", "watermark_ms")
        .withColumnRenamed("watermark_before_ms", "watermark_ms")
    )


def late_counts_by_delay(
    records: DataFrame,
    delays_ms: Sequence[int],
    size_ms: int = 3_000,
    num_ranges: int | None = None,
) -> DataFrame:
    """Records and late records for each candidate watermark delay (one scan for all).

    The running maximum does not depend on the delay, so it is computed once and each
    delay only changes a comparison inside a single aggregation.
    """
    marked = ordered_scan(records, list(ARRIVAL_ORDER), "event_ms", num_ranges=num_ranges)
    prev_max = F.greatest(F.coalesce(F.col("scan_prev_max"), F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))
    marked = with_tumbling_window(marked, f"{size_ms} milliseconds")
    last_ms = F.col("window_last_ms")
    aggs = [F.count(F.lit(1)).alias("records")] + [
        F.sum(F.when(last_ms <= prev_max - F.lit(d), 1).otherwise(0)).alias(f"late_{i}")
        for i, d in enumerate(delays_ms)
    ]
    totals = marked.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(d).cast("bigint").alias("delay_ms"), F.col(f"late_{i}").cast("bigint").alias("late_records"))
            for i, d in enumerate(delays_ms)
        ]
    )
    return (
        totals.select("records", F.inline(rows))
        .select(
            "delay_ms",
            "records",
            "late_records",
            (F.col("late_records") / F.col("records")).alias("late_share"),
        )
    )


def clock_watermark_pairs(
    records: DataFrame,
    lags_ms: Sequence[int] = (0, 5_000),
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    time_col: str = "event_ts",
    arrival_col: str = "arrival_ts",
) -> DataFrame:
    """One row per lag, record and window, with ``is_late`` under the lagged clock.

    A pair is late when the window closed (``end - 1 ms``) at or before the record's
    arrival clock minus the lag.
    """
    lags = F.array(*[F.lit(int(lag)).cast("bigint") for lag in lags_ms])
    windowed = with_window(records, time_col, size, slide)
    return windowed.withColumn("lag_ms", F.explode(lags)).withColumn(
        "is_late", closed_by(F.col("window_end"), F.unix_millis(arrival_col) - F.col("lag_ms"))
    )


def clock_watermark_count(
    records: DataFrame,
    keys: Sequence[str],
    lag_ms: int = 0,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    time_col: str = "event_ts",
    arrival_col: str = "arrival_ts",
) -> DataFrame:
    """Count per event-time window and keys, keeping only pairs still open on arrival."""
    windowed = with_window(records, time_col, size, slide)
    kept = windowed.where(~closed_by(F.col("window_end"), F.unix_millis(arrival_col) - F.lit(lag_ms)))
    return kept.groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias("cnt"))


def input_watermarks(
    records: DataFrame,
    input_col: str = "channel_id",
    delay_ms: int = 10_000,
    time_col: str = "event_ts",
) -> DataFrame:
    """Per input: records, largest event time and watermark; plus the combined watermark.

    The combined watermark is the slowest input's, taken as a scalar subquery over the
    per-input table.
    """
    per_input = records.groupBy(input_col).agg(
        F.count(F.lit(1)).alias("records"), F.max(time_col).alias("max_event_ts")
    ).withColumn("channel_watermark_ts", F.col("max_event_ts") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS"))
    combined = per_input.agg(F.min("channel_watermark_ts")).scalar()
    return per_input.withColumn("combined_watermark_ts", combined).withColumn(
        "is_slowest", F.col("channel_watermark_ts") == F.col("combined_watermark_ts")
    )
