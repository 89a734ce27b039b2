"""Declared schemas of the input tables and readers for them.

Every table is read with its declared schema rather than an inferred one, so a job
fails early on a changed input and never pays for schema inference.  A table lives at
``<data_dir>/<name>.parquet``, which may be a single file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the stream-job tables, column order as stored.
SCHEMAS: dict[str, str] = {
    "channels": (
        "channel_id bigint, channel_name string, kind string, parallelism int, "
        "declared_lag_ms bigint"
    ),
    "text_lines": "line_id bigint, channel_id bigint, arrival_ts timestamp, line string",
    "event_lines": "line_id bigint, channel_id bigint, arrival_ts timestamp, raw string",
    "keyed_readings": "seq bigint, sensor_id bigint, reading bigint, arrival_ts timestamp",
    "call_logs": (
        "log_id bigint, event_ts timestamp, arrival_ts timestamp, caller_id bigint, "
        "service string, endpoint string, status int, latency_ms int, message string"
    ),
    "order_events": (
        "event_id bigint, order_id bigint, status string, product_types array<string>, "
        "amount_cents bigint, event_ts timestamp, arrival_ts timestamp"
    ),
    "user_actions": (
        "action_id bigint, user_id bigint, action_type string, item_ref string, "
        "event_ts timestamp, arrival_ts timestamp"
    ),
    "corpus_docs": (
        "doc_id bigint, title string, lang string, body string, added_ts timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a finite DataFrame with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of its files, with the declared schema.

    A table stored as a folder is streamed file by file.  A table stored as one file is
    streamed from its parent folder through a file-name filter, because a file stream
    needs a folder.  Run it with ``trigger(availableNow=True)`` for a bounded stream
    that stops once every present file is processed.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
