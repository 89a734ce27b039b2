"""Running streams to completion, flushing finite inputs and idempotent sinks.

* :func:`run_until_caught_up` runs a query with ``trigger(availableNow=True)``: it
  processes every file present when it starts and stops.  The checkpoint keeps offsets
  and state, so the next run resumes exactly where this one stopped.
* Spark's watermark only moves with data, so the last windows of a finite input are
  never closed by the data alone.  :func:`append_end_marker` writes one record stamped
  far in the future into a marker folder that the job reads next to its input; the
  next run sees it, the watermark passes every real window and they are all emitted.
  The marker's own window never closes, so it never reaches the output.  Use it only
  once the input is complete: later data would be behind the watermark.
* :func:`batch_writer` returns a ``foreachBatch`` function that writes each micro-batch
  to its own ``batch_id=N`` folder with overwrite, so a replayed batch replaces its
  earlier attempt instead of duplicating it.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventide.streaming.keyed_table import KeyedTable

# Time of end-of-input markers: later than any real record.
END_MARKER_TIME = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)
END_MARKER_MS = int(END_MARKER_TIME.timestamp() * 1000)


#: State on disk: files sorted by key, each with a Bloom filter, and a bounded cache in memory.
#: So state may outgrow memory, and a key that was never seen is told without reading a file.
#: Rows aren't counted: that only feeds a metric and looks up every key once more when it is written.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextlib.contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_until_caught_up(
    writer: DataStreamWriter,
    timeout_s: float | None = None,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
) -> None:
    """Start the query with an available-now trigger and wait until it has caught up.

    With ``spark`` and ``state_partitions``, the state of a query that first starts is kept on
    disk (see ``STATE_ON_DISK``) in that many partitions.  A checkpoint keeps both for good, so
    they are chosen here on purpose instead of inheriting whatever the session has.  The
    session's settings are restored once the query has started.
    """
    chosen = {"spark.sql.shuffle.partitions": str(state_partitions), **STATE_ON_DISK} if spark is not None and state_partitions else {}
    with _settings(spark, chosen):
        query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def marker_stream(spark: SparkSession, marker_dir: str, schema: StructType) -> DataFrame:
    """Stream of end markers from ``marker_dir`` (created empty when missing)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(marker_dir)
    return spark.readStream.schema(schema).parquet(marker_dir)


def append_end_marker(spark: SparkSession, marker_dir: str, row: dict, schema: StructType) -> None:
    """Add one far-future marker record; fields missing from ``row`` are null."""
    values = tuple(row.get(field.name) for field in schema.fields)
    spark.createDataFrame([values], schema).write.mode("append").parquet(marker_dir)


def batch_writer(path: str):
    """``foreachBatch`` function writing batch N to ``<path>/batch_id=N`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def merge_writer(path: str, keys: list[str]):
    """``foreachBatch`` function that merges changed rows into a table with one row per key.

    See :class:`eventide.streaming.keyed_table.KeyedTable`; read it with :func:`current_table`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, path, batch.schema, keys).merge(batch, batch_id)

    return write


def current_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that :func:`merge_writer` has left below ``path``."""
    return KeyedTable(spark, path, schema, []).rows()
