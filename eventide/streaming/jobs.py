"""Structured Streaming forms of the jobs.

Each builder takes streaming input and returns a configured ``DataStreamWriter`` (or
wires ``foreachBatch``) with its checkpoint location; run it with
:func:`eventide.streaming.runner.run_until_caught_up` for a bounded run, or with any
other trigger for a live one.  Offsets and state live in the checkpoint, so a stopped
job resumes without loss or double counting, and the file sink writes each micro-batch
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.text import word_tokens
from eventide.operators.keyed import normalized_label
from eventide.operators.parse import accepted, classify_event_lines
from eventide.operators.watermarks import clock_watermark_count
from eventide.streaming.keyed_table import KeyedTable
from eventide.streaming.runner import batch_writer, merge_writer


def union_with_input_watermarks(inputs: list[DataFrame], time_col: str, delay: str) -> DataFrame:
    """Union several inputs, each with its own watermark on ``time_col``.

    Spark combines the inputs' watermarks with its default ``min`` policy, so event
    time advances at the slowest input: a fast input cannot close windows that a slow
    one still feeds.
    """
    marked = [df.withWatermark(time_col, delay) for df in inputs]
    combined = marked[0]
    for df in marked[1:]:
        combined = combined.unionByName(df)
    return combined


def _file_sink(df: DataFrame, out_path: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    return df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint).option(
        "path", out_path
    )


def copy_stream(stream: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Write every input row unchanged to a Parquet folder, exactly once."""
    return _file_sink(stream, out_path, checkpoint)


def line_stream(lines: DataFrame, out_path: str, checkpoint: str, line_col: str = "line") -> DataStreamWriter:
    """Raw lines as received: ``line_id, arrival_ts, value``."""
    return _file_sink(lines.select("line_id", "arrival_ts", F.col(line_col).alias("value")), out_path, checkpoint)


def stamp_ingestion(lines: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Stamp each row once with the time it enters the system (``ingest_ts``).

    ``current_timestamp()`` in a stream is the micro-batch time, recorded in the offset
    log, so a replayed batch gets the same stamp.
    """
    return _file_sink(lines.withColumn("ingest_ts", F.current_timestamp()), out_path, checkpoint)


def parse_to_table(
    lines: DataFrame, out_path: str, quarantine_path: str, checkpoint: str, mode: str = "filtered"
) -> DataStreamWriter:
    """Parse event lines per micro-batch into an output table and a quarantine table.

    Both are written per batch into ``batch_id=N`` folders with overwrite, so a batch
    replayed after a failure replaces its earlier attempt.
    """
    write_out = batch_writer(out_path)
    write_bad = batch_writer(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_event_lines(batch, mode).persist()
        try:
            write_out(
                accepted(classified).select("line_id", "channel_id", "arrival_ts", "key", "event_ms", "event_ts"),
                batch_id,
            )
            write_bad(
                classified.where(F.col("parse_status").isin("null_line", "too_few_fields", "bad_number")).select(
                    "line_id", "channel_id", "arrival_ts", "raw", F.col("parse_status").alias("reason")
                ),
                batch_id,
            )
        finally:
            classified.unpersist()

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def dedupe_stream(stream: DataFrame, id_col: str, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Write each id once: the first copy to arrive; later copies are dropped.

    The state holds every id seen, as copies may come arbitrarily late; use the RocksDB
    state store for large id sets.
    """
    return _file_sink(stream.dropDuplicates([id_col]), out_path, checkpoint)


def distinct_pairs_stream(actions: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Emit each (user, normalized action type) the first time it is seen."""
    pairs = actions.select("user_id", normalized_label("action_type").alias("action_type"))
    return _file_sink(pairs.dropDuplicates(["user_id", "action_type"]), out_path, checkpoint)


def keyed_counts_stream(actions: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Per (user, action type) distinct-action counts; changed counts are merged into the table."""
    counts = (
        actions.withColumn("action_type", normalized_label("action_type"))
        .dropDuplicates(["action_id"])
        .groupBy("user_id", "action_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge_writer(table_path, ["user_id", "action_type"]))
        .option("checkpointLocation", checkpoint)
    )


def running_totals_stream(readings: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Per sensor: readings, total and last seq so far; changed sensors are merged into the table."""
    totals = readings.groupBy("sensor_id").agg(
        F.count("reading").alias("readings"), F.sum("reading").alias("total"), F.max("seq").alias("last_seq")
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(merge_writer(table_path, ["sensor_id"]))
        .option("checkpointLocation", checkpoint)
    )


def order_status_stream(events: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Per order: status of the latest event (by event time, then id) and distinct events.

    The latest event is the maximum of ``(event_ts, event_id, status)``, so a late event
    older than the current one changes nothing.  Copies are dropped by ``event_id``.
    """
    current = (
        events.withColumn("status", normalized_label("status"))
        .dropDuplicates(["event_id"])
        .groupBy("order_id")
        .agg(F.max(F.struct("event_ts", "event_id", "status")).alias("_latest"), F.count(F.lit(1)).alias("events"))
        .select(
            "order_id",
            F.col("_latest.status").alias("status"),
            F.col("_latest.event_ts").alias("status_ts"),
            "events",
        )
    )
    return (
        current.writeStream.outputMode("update")
        .foreachBatch(merge_writer(table_path, ["order_id"]))
        .option("checkpointLocation", checkpoint)
    )


def sliding_word_count_stream(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    watermark_delay: str = "10 minutes",
    size: str = "10 seconds",
    slide: str = "5 seconds",
) -> DataStreamWriter:
    """Sliding word counts by arrival time; each window is appended once, when closed.

    ``watermark_delay`` is how far arrival times may run out of order between
    micro-batches; a line further behind is dropped from windows already closed.
    """
    words = lines.withWatermark("arrival_ts", watermark_delay).select(
        "arrival_ts", F.explode(word_tokens(F.col("line"))).alias("word")
    )
    counts = words.groupBy(F.window("arrival_ts", size, slide).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return _file_sink(
        counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"),
        out_path,
        checkpoint,
    )


def clock_partial_counts_stream(lines: DataFrame, out_path: str, checkpoint: str, lag_ms: int = 0) -> DataStreamWriter:
    """Event-time sliding counts per key and micro-batch, the clock at arrival as watermark.

    The counts of all batches add up to those of the whole input, in whatever order it
    comes; future-dated records count like any others.  A replayed batch replaces its counts.
    """
    write_counts = batch_writer(out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = accepted(classify_event_lines(batch, "normalized"))
        counts = clock_watermark_count(records, ["key"], lag_ms=lag_ms)
        write_counts(counts.select("window_start", "window_end", "key", "cnt"), batch_id)

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def failed_calls_per_minute_stream(
    calls: DataFrame, out_path: str, checkpoint: str, delay: str = "10 minutes"
) -> DataStreamWriter:
    """Failed calls per event-time minute, copies dropped within the watermark.

    Each minute is appended once the watermark (largest event time minus ``delay``)
    passes its end.
    """
    failed = calls.where(F.col("event_ts").isNotNull() & F.col("status").between(500, 599))
    counts = (
        failed.withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["log_id"])
        .groupBy(F.window("event_ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("errors"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")
    )
    return _file_sink(counts, out_path, checkpoint)


COMPLETION_TIMES = "order_id bigint, created_ts timestamp, completed_ts timestamp"


def completion_times_stream(events: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Per order, when it was first created and first completed, whichever event comes first.

    Each batch merges its orders into the table, which is the only state: an order that waits
    for its other event has a null there.  Copies and replayed batches change no minimum.
    """
    status = normalized_label("status")
    times = {name: F.min(F.when(status == name.removesuffix("_ts"), F.col("event_ts"))) for name in ("created_ts", "completed_ts")}

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, table_path, COMPLETION_TIMES, ["order_id"])
        new = batch.where(status.isin("created", "completed")).groupBy("order_id").agg(*[t.alias(name) for name, t in times.items()])
        known = table.rows_of(new.select("order_id"), below=batch_id)
        table.merge(new.unionByName(known).groupBy("order_id").agg(*[F.min(name).alias(name) for name in times]), batch_id)

    return events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
