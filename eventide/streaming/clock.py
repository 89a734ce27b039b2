"""Streams that act when the clock moves on, whether or not more data arrives.

Spark's watermark moves with rows only, so a quiet input would leave its last windows open.
These jobs therefore read a second stream of clock ticks: rows with nothing but a time.  A
tick closes what ends before it and stands for no data, so whatever arrives after a quiet
spell still counts.  On a live job, Spark's ``rate`` source can tick:

    spark.readStream.format("rate").load().select(F.col("timestamp").alias("arrival_ts"))

``delay`` is how far rows may lag behind the clock; it must cover the disorder between
files.  Offsets and state live in the checkpoint.

The functions with state per key run in Python workers and keep little: a few times, an
open group, or the rows of the windows that are still open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def with_clock(rows: DataFrame, ticks: DataFrame, delay: str, time_col: str = "arrival_ts") -> DataFrame:
    """``rows`` under a watermark that follows both them and ``ticks`` (one column, ``time_col``).

    Rows without a time are left out.  Filter ``rows`` before, not after: Spark moves a
    condition on other columns below the watermark, where it would also remove the ticks.
    """
    tick = ticks.select(time_col, F.col(time_col).alias("_tick"))
    both = rows.unionByName(tick, allowMissingColumns=True).withWatermark(time_col, delay)
    # A condition on the time itself is applied only after the watermark has seen the tick.
    return both.where(~F.col(time_col).eqNullSafe(F.col("_tick"))).drop("_tick")


def recent_calls(calls: DataFrame, ticks: DataFrame, delay: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Calls and failed calls per service in sliding windows of arrival time, once each closes.

    Re-delivered copies (equal ``log_id`` and arrival time) count once.
    """
    arrived = with_clock(calls.select("log_id", "service", "status", "arrival_ts"), ticks, delay)
    return (
        arrived.dropDuplicates(["log_id", "arrival_ts"])
        .groupBy(F.window("arrival_ts", size, slide).alias("w"), "service")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status").between(500, 599)).alias("errors"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "service", "calls", "errors")
    )


def _keep(state: GroupState, values: tuple | None, wake_ms: int | None = None) -> None:
    """Stores ``values`` until the clock passes ``wake_ms``; drops the state for None."""
    if values is None:
        if state.exists:
            state.remove()
        return
    state.update(values)
    state.setTimeoutTimestamp(max(int(wake_ms), state.getCurrentWatermarkMs()))


def _ends_of_slots(timeout_ms: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keeps the first and last row of a key per slot of ``timeout_ms``: no silence fits between."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            slots = rows.groupby([rows["key"], rows["ms"] // timeout_ms], dropna=False)["ms"]
            found = pd.concat([slots.min(), slots.max()]).rename_axis(["key", "slot"]).reset_index("key")
            yield found.drop_duplicates().assign(arrival_ts=lambda r: pd.to_datetime(r["ms"], unit="ms"))[["key", "ms", "arrival_ts"]]

    return reduce


def silences(rows: DataFrame, ticks: DataFrame, delay: str, key: str, timeout_ms: int) -> DataFrame:
    """``key, last_seen_ts, alert_ts`` whenever a key has sent nothing for over ``timeout_ms``.

    The alert comes as soon as the clock says so, not with the key's next row.  The state is
    the spans in which the key was heard and that the clock may still extend.
    """

    def update(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        begins, ends = state.get if state.exists else ([], [])
        heard = np.concatenate([np.zeros(0, np.int64), *[rows["ms"].to_numpy(np.int64) for rows in batches]])
        begins, ends = (np.concatenate([np.array(known, np.int64), heard]) for known in (begins, ends))
        order = np.argsort(begins, kind="stable")
        begins, ends = begins[order], np.maximum.accumulate(ends[order])
        apart = begins[1:] > ends[:-1] + timeout_ms
        begins, ends = begins[np.append(True, apart)], ends[np.append(apart, True)]
        over = ends + timeout_ms < state.getCurrentWatermarkMs()
        if over.all():
            _keep(state, None)
        else:
            _keep(state, (begins[~over].tolist(), ends[~over].tolist()), ends[~over][0] + timeout_ms)
        yield pd.DataFrame({"key": [group[0]] * int(over.sum()), "last_ms": ends[over]})

    timed = rows.where(F.col("arrival_ts").isNotNull()).select(F.col(key).alias("key"), F.unix_millis("arrival_ts").alias("ms"))
    kind = dict(rows.dtypes)[key]
    few = timed.mapInPandas(_ends_of_slots(timeout_ms), f"key {kind}, ms bigint, arrival_ts timestamp")
    alerts = with_clock(few, ticks, delay).groupBy("key").applyInPandasWithState(
        update, f"key {kind}, last_ms bigint", "begins array<bigint>, ends array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select(
        F.col("key").alias(key),
        F.timestamp_millis("last_ms").alias("last_seen_ts"),
        F.timestamp_millis(F.col("last_ms") + timeout_ms).alias("alert_ts"),
    )


def process_closed_windows(
    rows: DataFrame,
    ticks: DataFrame,
    delay: str,
    key: str,
    time_col: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    size_ms: int,
    wait_ms: int = 0,
) -> DataFrame:
    """Applies ``fn`` once to all rows of each key and tumbling window of ``time_col``.

    A window closes when the clock is ``wait_ms`` past its last millisecond, and a row counts
    only if it arrived before that.  ``fn`` gets the rows of all micro-batches together and
    returns columns of ``schema``; ``window_start``, ``window_end`` and the key are put before
    them.  The rows of an open window are held in the state of one group, so use this for
    windows of bounded size, and pass only the columns that ``fn`` needs.
    """

    def update(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = list(state.get[0]) if state.exists else []
        for batch in batches:
            table = pa.RecordBatch.from_pandas(batch, preserve_index=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_batch(table)
            held.append(sink.getvalue().to_pybytes())
        closes = group[1] + size_ms - 1 + wait_ms
        if state.getCurrentWatermarkMs() <= closes:
            _keep(state, (held,), closes)
            return
        _keep(state, None)
        found = fn(pd.concat([pa.ipc.open_stream(part).read_pandas() for part in held], ignore_index=True))
        found.insert(0, "_key", group[0])
        found.insert(1, "_start", group[1])
        yield found

    ms = F.unix_millis(time_col)
    placed = rows.withColumn("_start", ms - F.pmod(ms, F.lit(size_ms)))
    in_time = placed.where(F.col("_start") + size_ms - 1 + wait_ms > F.unix_millis("arrival_ts"))
    found = with_clock(in_time, ticks, delay).groupBy(key, "_start").applyInPandasWithState(
        update, f"_key {dict(rows.dtypes)[key]}, _start bigint, {schema}", "held array<binary>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        F.col("_key").alias(key),
        *found.columns[2:],
    )
