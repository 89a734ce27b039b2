"""Streaming jobs run over the input tables as bounded streams.

Each job reads its table as a stream with the declared schema, keeps offsets and
state in a checkpoint below the shared folder, runs until it has caught up with the
input (``availableNow``) and returns its output table read back.  Jobs with event-time
windows then append an end-of-input marker and run once more, so that every window of
the finite input is emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.layout import spread
from eventide.operators.scan import default_ranges
from eventide.plans.common import run_until_caught_up, stream_parse_event_lines, table_stream
from eventide.plans.corpus import EXCERPT_DRAWS, EXCERPT_SEED
from eventide.plans.words import sliding_word_counts
from eventide.session import new_run_dir
from eventide.sources.corpus import corpus_excerpts
from eventide.sources.tables import read_table, schema_of
from eventide.streaming import in_order, jobs, merged_inputs, runner
from eventide.streaming.runner import (
    END_MARKER_TIME,
    append_end_marker,
    current_table,
    marker_stream,
)

RESTARTABLE_SINK_SQL = r"""WITH parsed AS (
  SELECT line_id, channel_id, arrival_ts, raw, fields, fields[1] AS key,
         CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS event_ms
  FROM (SELECT *, CASE WHEN regexp_full_match(s, ',+') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS fields
        FROM (SELECT *, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM event_lines)))
SELECT line_id, channel_id, key, make_timestamp(event_ms * 1000) AS event_ts, arrival_ts::TIMESTAMP AS arrival_ts
FROM parsed WHERE raw IS NOT NULL AND len(fields) = 2 AND event_ms IS NOT NULL"""

LINE_STREAM_SQL = "SELECT line_id, arrival_ts::TIMESTAMP AS arrival_ts, line AS value FROM text_lines"

DEDUPE_REDELIVERED_LOGS_SQL = """SELECT DISTINCT log_id, event_ts::TIMESTAMP AS event_ts, arrival_ts::TIMESTAMP AS arrival_ts,
       caller_id, service, endpoint, status, latency_ms, message
FROM call_logs"""

RUNNING_TOTALS_UPSERT_SQL = """SELECT sensor_id, count(reading) AS readings, CAST(sum(reading) AS BIGINT) AS total,
       max(seq) AS last_seq
FROM keyed_readings GROUP BY sensor_id"""

ORDER_STATUS_UPSERT_SQL = """WITH e AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, event_ts FROM order_events)
SELECT order_id, arg_max(status, (event_ts, event_id)) AS status,
       max(event_ts)::TIMESTAMP AS status_ts, count(*) AS events
FROM e GROUP BY order_id"""


def bounded_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings read once as a finite table and once as a bounded stream that stops.

    Returns the stream's output.  Raises an error unless it has the same rows as the table.
    """
    run = new_run_dir(spark, "bounded_source")
    table = read_table(spark, data_dir, "keyed_readings")
    writer = jobs.copy_stream(table_stream(spark, data_dir, "keyed_readings"), f"{run}/out", f"{run}/cp")
    run_until_caught_up(writer, spark)
    streamed = spark.read.schema(table.schema).parquet(f"{run}/out").select(*table.columns)
    # Row count and a sum of row hashes, in whatever order the rows come.
    content = [F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))]
    if table.agg(*content).first() != streamed.agg(*content).first():
        raise RuntimeError("the bounded stream and the finite table of keyed_readings differ")
    return streamed


def line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines read as a stream of arriving files, one record per line, untouched."""
    run = new_run_dir(spark, "line_stream")
    writer = jobs.line_stream(table_stream(spark, data_dir, "text_lines"), f"{run}/out", f"{run}/cp")
    run_until_caught_up(writer, spark)
    return spark.read.schema("line_id bigint, arrival_ts timestamp, value string").parquet(f"{run}/out")


def restartable_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines parsed per micro-batch into an output table that survives restarts."""
    records = stream_parse_event_lines(spark, data_dir, "filtered", new_run_dir(spark, "restartable_sink"))
    return records.select("line_id", "channel_id", "key", "event_ts", "arrival_ts")


def dedupe_redelivered_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call logs with re-delivered copies removed, each record written once."""
    run = new_run_dir(spark, "dedupe_redelivered_logs")
    writer = jobs.dedupe_stream(table_stream(spark, data_dir, "call_logs"), "log_id", f"{run}/out", f"{run}/cp")
    run_until_caught_up(writer, spark)
    return spark.read.schema(schema_of("call_logs")).parquet(f"{run}/out")


def stateful_distinct_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (user, action type) pair emitted once, when first seen on the action stream."""
    run = new_run_dir(spark, "stateful_distinct_stream")
    writer = jobs.distinct_pairs_stream(table_stream(spark, data_dir, "user_actions"), f"{run}/out", f"{run}/cp")
    run_until_caught_up(writer, spark)
    return spark.read.schema("user_id bigint, action_type string").parquet(f"{run}/out")


def keyed_map_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user action-type counts kept as streaming state, read as a map per user."""
    run = new_run_dir(spark, "keyed_map_stream")
    writer = jobs.keyed_counts_stream(table_stream(spark, data_dir, "user_actions"), f"{run}/table", f"{run}/cp")
    run_until_caught_up(writer, spark)
    current = current_table(spark, f"{run}/table", "user_id bigint, action_type string, n bigint")
    return current.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("action_type", "n")))).alias("action_counts"),
        F.sum("n").alias("actions"),
    )


def running_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's running totals, merged per micro-batch into the current table."""
    run = new_run_dir(spark, "running_totals_upsert")
    writer = jobs.running_totals_stream(table_stream(spark, data_dir, "keyed_readings"), f"{run}/table", f"{run}/cp")
    run_until_caught_up(writer, spark)
    schema = "sensor_id bigint, readings bigint, total bigint, last_seq bigint"
    return current_table(spark, f"{run}/table", schema)


RUNNING_AGGREGATE_STREAM_SQL = """SELECT sensor_id, count(reading) AS running_count, avg(reading) AS running_mean
FROM keyed_readings GROUP BY sensor_id"""


def running_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's running count and mean of readings, kept as streaming state.

    The stream keeps count and sum per sensor and merges changed sensors per
    micro-batch into the current table; the mean is finished from them when read
    (null for a sensor whose readings were all null).
    """
    run = new_run_dir(spark, "running_aggregate_stream")
    writer = jobs.running_totals_stream(table_stream(spark, data_dir, "keyed_readings"), f"{run}/table", f"{run}/cp")
    run_until_caught_up(writer, spark)
    schema = "sensor_id bigint, readings bigint, total bigint, last_seq bigint"
    current = current_table(spark, f"{run}/table", schema)
    return current.select(
        "sensor_id",
        F.col("readings").alias("running_count"),
        (F.col("total") / F.col("readings")).alias("running_mean"),
    )


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current status of every order, merged per micro-batch into the order table."""
    run = new_run_dir(spark, "order_status_upsert")
    writer = jobs.order_status_stream(table_stream(spark, data_dir, "order_events"), f"{run}/table", f"{run}/cp")
    run_until_caught_up(writer, spark)
    schema = "order_id bigint, status string, status_ts timestamp, events bigint"
    return current_table(spark, f"{run}/table", schema)


ORDER_COMPLETION_TIMES_SQL = """WITH t AS (
  SELECT order_id, min(event_ts) FILTER (WHERE lower(trim(status)) = 'created') AS created_ts,
         min(event_ts) FILTER (WHERE lower(trim(status)) = 'completed') AS completed_ts
  FROM order_events GROUP BY order_id),
d AS (SELECT *, epoch_us(completed_ts) - epoch_us(created_ts) AS us FROM t WHERE created_ts IS NOT NULL AND completed_ts IS NOT NULL)
SELECT order_id, created_ts::TIMESTAMP AS created_ts, completed_ts::TIMESTAMP AS completed_ts,
       (us - (us % 1000 + 1000) % 1000) // 1000 AS took_ms
FROM d"""


def order_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each completed order took, with its two events matched on the order stream."""
    run = new_run_dir(spark, "order_completion_times")
    writer = jobs.completion_times_stream(table_stream(spark, data_dir, "order_events"), f"{run}/table", f"{run}/cp")
    run_until_caught_up(writer, spark)
    orders = current_table(spark, f"{run}/table", jobs.COMPLETION_TIMES).where("created_ts is not null and completed_ts is not null")
    micros = orders.withColumn("_us", F.unix_micros("completed_ts") - F.unix_micros("created_ts"))
    return micros.select("order_id", "created_ts", "completed_ts", F.expr("(_us - pmod(_us, 1000)) div 1000").alias("took_ms"))


def run_in_order(
    spark: SparkSession, data_dir: str, table: str, columns: list[str], run: str, step: in_order.Step, partitions: int | None = None
) -> None:
    """Reads ``table`` as a stream to its end and hands its rows to ``step`` in the order of ``columns``.

    The step shuffles into as many ``partitions``, by default one per core.
    """
    bound = in_order.until_all_files(read_table(spark, data_dir, table), columns, run)
    writer = in_order.process_in_order(table_stream(spark, data_dir, table), columns, run, bound, step)
    runner.run_until_caught_up(writer, spark=spark, state_partitions=partitions or runner.default_state_partitions(spark))


def _count_windows(spark: SparkSession, data_dir: str, job: str) -> str:
    run = new_run_dir(spark, job)
    run_in_order(spark, data_dir, "keyed_readings", ["seq"], run, in_order.count_windows_step(run))
    return run


def count_window_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-window averages of three readings per sensor, with the open groups kept as state."""
    run = _count_windows(spark, data_dir, "count_window_average_stream")
    return in_order.complete_groups(spark, run).select("sensor_id", "group_index", "avg")


def count_window_buffer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows of three readings per sensor with the readings, as a stream."""
    return in_order.complete_groups(spark, _count_windows(spark, data_dir, "count_window_buffer_stream"))


PENDING_COUNT_WINDOWS_SQL = """WITH r AS (
  SELECT sensor_id, reading, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS place,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM keyed_readings WHERE reading IS NOT NULL)
SELECT sensor_id, count(*) AS pending, sum(reading)::BIGINT AS pending_sum FROM r WHERE place > n // 3 * 3 GROUP BY sensor_id"""


def pending_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose last group of three readings is incomplete, from the stream's saved state."""
    pending = in_order.open_groups(spark, _count_windows(spark, data_dir, "pending_count_windows"))
    total = F.aggregate("readings.reading", F.lit(0).cast("bigint"), lambda total, reading: total + reading)
    return pending.select("sensor_id", F.size("readings").cast("bigint").alias("pending"), total.alias("pending_sum"))


def _with_markers(spark: SparkSession, data_dir: str, table: str, marker_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, table).unionByName(marker_stream(spark, marker_dir, schema_of(table)))


def _run_and_flush(spark: SparkSession, build, marker_dir: str, table: str, marker: dict) -> None:
    """Run until caught up, then append the end marker and run once more to flush."""
    run_until_caught_up(build(), spark)
    append_end_marker(spark, marker_dir, marker, schema_of(table))
    run_until_caught_up(build(), spark)


def sliding_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding word counts as a restartable stream; every window emitted once it is complete.

    Files can arrive in any order, so lines wait until no earlier one can come.
    """
    run = new_run_dir(spark, "sliding_word_count_stream")
    step = in_order.window_counts_step(run, lambda lines: sliding_word_counts(spread(lines, "line_id")))
    run_in_order(spark, data_dir, "text_lines", ["unix_micros(arrival_ts)"], run, step, default_ranges(spark.range(0)))
    return in_order.window_counts(spark, run)


def tumbling_window_listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 s window listing under a 10 s watermark, each window listed when it closes.

    Each record is judged once, against the largest event time that arrived before it.
    """
    run = new_run_dir(spark, "tumbling_window_listing_stream")
    run_in_order(spark, data_dir, "event_lines", ["unix_micros(arrival_ts)"], run, in_order.window_listing_step(run))
    return in_order.window_listings(spark, run, input_has_ended=True)


def merged_channels_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per key and 3 s window over all channels; the slowest active one holds event time back."""
    run = new_run_dir(spark, "merged_channels_window_count")
    run_in_order(spark, data_dir, "event_lines", ["unix_micros(arrival_ts)"], run, merged_inputs.merged_inputs_step(run))
    return merged_inputs.merged_window_counts(spark, run)


def event_time_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sliding counts with the arrival clock as watermark, as a stream.

    Whether a record is late depends on its own arrival only, so every micro-batch counts
    its records on its own and the counts are added up.
    """
    run = new_run_dir(spark, "event_time_count_stream")
    writer = jobs.clock_partial_counts_stream(table_stream(spark, data_dir, "event_lines"), f"{run}/counts", f"{run}/cp")
    run_until_caught_up(writer, spark)
    counts = spark.read.schema("window_start timestamp, window_end timestamp, key string, cnt bigint").parquet(f"{run}/counts")
    return counts.groupBy("window_start", "window_end", "key").agg(F.sum("cnt").alias("cnt"))


def errors_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls per event-time minute over the call-log stream, each minute once closed."""
    run = new_run_dir(spark, "errors_per_minute_stream")
    markers = f"{run}/markers"

    def build():
        calls = _with_markers(spark, data_dir, "call_logs", markers)
        return jobs.failed_calls_per_minute_stream(calls, f"{run}/out", f"{run}/cp")

    marker = {
        "log_id": -1, "event_ts": END_MARKER_TIME, "arrival_ts": END_MARKER_TIME, "service": "end-of-input",
        "endpoint": "", "status": 500,
    }
    _run_and_flush(spark, build, markers, "call_logs", marker)
    return spark.read.schema("window_start timestamp, window_end timestamp, errors bigint").parquet(f"{run}/out")


def ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stamped once on entry (replay-stable), then word counts per 5 s of entry time."""
    run = new_run_dir(spark, "ingestion_time")
    writer = jobs.stamp_ingestion(table_stream(spark, data_dir, "text_lines"), f"{run}/out", f"{run}/cp")
    run_until_caught_up(writer, spark)
    stamped = spark.read.schema(
        StructType(schema_of("text_lines").fields + StructType.fromDDL("ingest_ts timestamp").fields)
    ).parquet(f"{run}/out")
    return sliding_word_counts(stamped, time_col="ingest_ts", size="5 seconds", slide=None)


def corpus_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus excerpts fed straight to an output folder by a stream, once each."""
    run = new_run_dir(spark, "corpus_feed")
    docs = table_stream(spark, data_dir, "corpus_docs")
    excerpts = corpus_excerpts(docs, EXCERPT_DRAWS, EXCERPT_SEED).select("doc_id", "draw", "excerpt")
    run_until_caught_up(jobs.copy_stream(excerpts, f"{run}/out", f"{run}/cp"), spark)
    return spark.read.schema("doc_id bigint, draw int, excerpt string").parquet(f"{run}/out")
