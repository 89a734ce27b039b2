"""Input preparation shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.layout import spread
from eventide.operators.parse import REJECT_REASONS, classify_event_lines
from eventide.session import new_run_dir
from eventide.sources.tables import read_table, read_table_stream
from eventide.streaming import jobs
from eventide.streaming.runner import default_state_partitions
from eventide.streaming.runner import run_until_caught_up as _run_query

_RECORD_COLUMNS = ("line_id", "channel_id", "arrival_ts", "key", "event_ms", "event_ts")


def parse_event_table(spark: SparkSession, data_dir: str, mode: str, path: str) -> None:
    """Parse ``event_lines`` once and write records and rejected lines into folders of their own.

    * ``<path>/outcome=record``: the accepted records;
    * ``<path>/outcome=rejected``: the quarantine, see :func:`quarantine`;
    * ``<path>/outcome=dropped``: the ids of lines that the ``filtered`` parser skips silently.
    """
    lines = spread(read_table(spark, data_dir, "event_lines"), "line_id")
    is_rejected = F.col("parse_status").isin(*REJECT_REASONS)
    outcome = F.when(F.col("parse_status") == "ok", "record").when(is_rejected, "rejected").otherwise("dropped")
    classified = classify_event_lines(lines, mode).withColumn("outcome", outcome)
    classified.withColumn("raw", F.when(is_rejected, F.col("raw"))).write.partitionBy("outcome").parquet(path)


def _with_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One folder of a parsed table, which is missing if no line had that outcome."""
    schema = "line_id bigint, channel_id bigint, arrival_ts timestamp, raw string, parse_status string, key string, event_ms bigint, event_ts timestamp, outcome string"
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)


def event_records(
    spark: SparkSession, data_dir: str, mode: str = "normalized", job: str = "event_records"
) -> DataFrame:
    """Parsed ``event_lines``: ``line_id, channel_id, arrival_ts, key, event_ms, event_ts``.

    The lines are parsed once, below the run folder of ``job`` (see :func:`parse_event_table`),
    and the accepted records are read back.  Parsing inline instead would let Catalyst copy the
    parse into the filter on its outcome and push it below the spreading exchange, so every
    line would be parsed twice, the first time before the work is spread.  Later passes read
    the narrow records only.
    """
    path = f"{new_run_dir(spark, job)}/parsed"
    parse_event_table(spark, data_dir, mode, path)
    return _with_outcome(spark, path, "record").select(*_RECORD_COLUMNS)


def quarantine(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The rejected lines of a parsed table: ``line_id, channel_id, arrival_ts, raw, reason``."""
    return _with_outcome(spark, parsed_path, "rejected").select(
        "line_id", "channel_id", "arrival_ts", "raw", F.col("parse_status").alias("reason")
    )


# Files per micro-batch: bounds the size of a batch (and of the work a restart repeats)
# without turning a large folder into one micro-batch per file.
FILES_PER_TRIGGER = 1000


def run_until_caught_up(writer, spark: SparkSession) -> None:
    """Run a job's stream to the end of its input, with one state partition per core."""
    _run_query(writer, spark=spark, state_partitions=default_state_partitions(spark))


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_stream(spark, data_dir, table, max_files_per_trigger=FILES_PER_TRIGGER)


PARSED_RECORDS_SCHEMA = (
    "line_id bigint, channel_id bigint, arrival_ts timestamp, key string, event_ms bigint, event_ts timestamp, "
    "batch_id bigint"
)


def stream_parse_event_lines(spark: SparkSession, data_dir: str, mode: str, run: str) -> DataFrame:
    """Read ``event_lines`` as a bounded line stream and parse it into ``<run>/out``.

    Rejected lines go to ``<run>/quarantine``; offsets are kept in ``<run>/cp``, so the
    ingestion resumes where it stopped.  Returns the parsed records read back.
    """
    writer = jobs.parse_to_table(
        table_stream(spark, data_dir, "event_lines"), f"{run}/out", f"{run}/quarantine", f"{run}/cp", mode
    )
    run_until_caught_up(writer, spark)
    return spark.read.schema(PARSED_RECORDS_SCHEMA).parquet(f"{run}/out").drop("batch_id")
