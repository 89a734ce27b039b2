"""Extension points for user logic that built-in expressions cannot state.

* :func:`map_records` - exactly one row out per row in.  Pass column expressions (kept
  inside code generation), among them user functions on Arrow arrays
  (``pyspark.sql.functions.arrow_udf``), which are sent their own arguments only.  Logic that
  needs whole records can be a pandas function instead.
* :func:`flat_map_records` - zero or more rows out per row in, through ``mapInPandas``.
* :func:`process_window` - user logic over a key, its window bounds and all records of
  the window, through ``applyInPandas`` on (key, window) groups.  A group is held in
  memory, so use it for windows of bounded size; counts, sums and listings are
  cheaper with :func:`eventide.operators.windows.window_aggregate`.
* :func:`process_keyed` - per-record logic with per-key state, in order.  Rows are
  hash-partitioned by key and sorted, and the handler sees them in Arrow batches while
  the state of the current key is carried along, so memory stays bounded by the batch
  size however many rows a key has.  A key's rows are processed in one task because
  an arbitrary fold is sequential; associative folds (sums, counts, maxima) should use
  :func:`eventide.operators.scan.ordered_scan`, which splits a hot key.

Python functions passed in are shipped to the workers by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.windows import with_window


def map_records(
    df: DataFrame,
    columns: Mapping[str, Column] | None = None,
    fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """One output row per input row.

    With ``columns``, each entry becomes an output column (a projection).  With ``fn``,
    the function maps each pandas batch to a batch of the same length with ``schema``.
    """
    if columns is not None:
        return df.select(*[col.alias(name) for name, col in columns.items()])
    if fn is None or schema is None:
        raise ValueError("pass either columns, or fn with schema")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_records must return exactly one row per input row")
            yield out

    return df.mapInPandas(apply, schema)


def flat_map_records(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each pandas batch to any rows."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)


def process_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    size: str,
    slide: str | None = None,
) -> DataFrame:
    """Apply ``fn`` to all records of each key and window.

    ``fn`` receives a pandas frame with the group's records plus ``window_start`` and
    ``window_end`` and returns rows of ``schema``.  On a stream, a call would see one
    micro-batch only; :func:`eventide.streaming.clock.process_closed_windows` waits for all.
    """
    if df.isStreaming:
        raise ValueError("process_window takes tables; use process_closed_windows for streams")
    windowed = with_window(df, time_col, size, slide)
    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


KeyedHandler = Callable[[Any, Any, pd.DataFrame], "tuple[Any, pd.DataFrame]"]


def process_keyed(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    handler: KeyedHandler,
    schema: StructType | str,
    initial_state: Callable[[Any], Any] = lambda key: None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``handler(key, state, rows) -> (state, output)`` over each key's rows in order.

    ``rows`` is a pandas frame of consecutive rows of one key (a key may arrive in
    several calls); ``state`` starts as ``initial_state(key)`` and is whatever the
    previous call for the key returned.  Outputs must have ``schema``.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, F.col(key)).sortWithinPartitions(key, *order)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            if batch.empty:
                continue
            starts = batch[key].ne(batch[key].shift()).to_numpy()
            starts[0] = True
            bounds = list(starts.nonzero()[0]) + [len(batch)]
            for begin, end in zip(bounds[:-1], bounds[1:]):
                rows = batch.iloc[begin:end]
                value = rows[key].iloc[0]
                if current is None or value != current[0]:
                    current, state = (value,), initial_state(value)
                state, out = handler(value, state, rows.reset_index(drop=True))
                if out is not None and len(out):
                    yield out

    return ordered.mapInPandas(apply, schema)
