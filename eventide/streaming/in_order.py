"""Streams whose results depend on the order of rows, with state carried from batch to batch.

Files arrive in any order, but a count of every third reading or a watermark needs the rows in
theirs.  So a row waits until no earlier one can come any more:

* :func:`until_all_files` knows the files of a finite input and the lowest value in each;
* :func:`behind_newest` lets rows wait for a fixed time, for inputs that never end.

Whatever has become ready goes to a step function, once.  The step keeps what it needs for the
next batch in tables below the job's folder: an open group, or the largest time so far.  Input
that was read is never read again, also after a restart.  A replayed batch starts from the
tables of the batch before it and replaces its own.  Within a batch the work is an ordered scan,
so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators.keyed import expiring_groups
from eventide.operators.parse import parse_event_lines_once
from eventide.operators.scan import ordered_scan
from eventide.operators.watermarks import bounded_disorder_watermark
from eventide.operators.windows import list_records, with_tumbling_window
from eventide.session import write_table
from eventide.streaming.keyed_table import KeyedTable

_FILE = "_file"
_BEFORE_ALL = -(2**63)

#: ``(rows, batch_id)`` to the lowest values that rows yet to come can have, or None at the end.
Bound = Callable[[DataFrame, int], tuple | None]
#: ``(rows, batch_id, lows)``: what became ready, and the lowest values still to come.
Step = Callable[[DataFrame, int, tuple | None], None]


def until_all_files(table: DataFrame, columns: list[str], folder: str) -> Bound:
    """For a finite input: the lowest values of ``columns`` in the files that are still to be read."""
    lows = [F.min(F.expr(column)).alias(f"low_{i}") for i, column in enumerate(columns)]
    starts = write_table(table.groupBy(F.input_file_name().alias(_FILE)).agg(*lows), f"{folder}/files")

    def bound(rows: DataFrame, batch_id: int) -> tuple | None:
        rows.select(_FILE).distinct().write.mode("overwrite").parquet(f"{folder}/read/batch_id={batch_id}")
        read = starts.sparkSession.read.parquet(f"{folder}/read").where(F.col("batch_id") <= batch_id)
        left = starts.join(read, _FILE, "left_anti").agg(*[F.min(f"low_{i}") for i in range(len(columns))]).first()
        return None if left[0] is None else tuple(left)

    return bound


def behind_newest(time: str, delay: int) -> Bound:
    """For an endless input: rows wait until one has arrived whose ``time`` is ``delay`` higher."""

    def bound(rows: DataFrame, batch_id: int) -> tuple | None:
        newest = rows.agg(F.max(F.expr(time))).first()[0]
        return (_BEFORE_ALL if newest is None else newest - delay,)

    return bound


def process_in_order(stream: DataFrame, columns: list[str], folder: str, bound: Bound, step: Step) -> DataStreamWriter:
    """Hands every row to ``step`` once no row with a lower ``columns[0]`` can come.

    ``columns`` are whole-number expressions, those that ``bound`` looks at.  Rows that wait are
    kept below ``folder``, as is the stream's checkpoint.
    """
    order = F.expr(columns[0])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.drop(_FILE)
        if batch_id:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{folder}/waiting/batch_id={batch_id - 1}"))
        lows = bound(batch, batch_id)
        still_waits = F.lit(False) if lows is None else F.coalesce(order >= F.lit(lows[0]), F.lit(False))
        waiting = write_table(rows.where(still_waits), f"{folder}/waiting/batch_id={batch_id}")
        if lows is not None:
            held = waiting.agg(*[F.min(F.expr(column)) for column in columns]).first()
            lows = tuple(low if other is None else min(low, other) for low, other in zip(lows, held))
        step(rows.where(~still_waits), batch_id, lows)

    with_file = stream.withColumn(_FILE, F.input_file_name())
    return with_file.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")


def last_batch_of(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before this one left in ``folder``."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}")


OPEN_GROUPS = "sensor_id bigint, n_groups bigint, readings array<struct<seq:bigint,reading:bigint>>"
GROUPS = "sensor_id bigint, group_index bigint, n bigint, total bigint, readings array<struct<seq:bigint,reading:bigint>>"


def count_windows_step(folder: str, size: int = 3) -> Step:
    """Cuts each sensor's non-null readings into groups of ``size``, in the order of ``seq``.

    The state is a table with one row per sensor: how many groups are complete, and the
    readings of the open one.  Read groups with :func:`complete_groups` and the state with
    :func:`open_groups`.
    """

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        state = KeyedTable(rows.sparkSession, f"{folder}/state", OPEN_GROUPS, ["sensor_id"])
        new = rows.where("reading is not null").select("sensor_id", "seq", "reading", F.lit(1).cast("bigint").alias("places"))
        known = state.rows_of(new.select("sensor_id"), below=batch_id)
        # One row stands for all readings of complete groups, so that later ones are numbered on.
        done = known.select(
            "sensor_id", F.lit(_BEFORE_ALL).alias("seq"), F.lit(None).cast("bigint").alias("reading"), (F.col("n_groups") * size).alias("places")
        )
        waiting = known.select("sensor_id", F.inline("readings")).withColumn("places", F.lit(1).cast("bigint"))
        placed = ordered_scan(new.unionByName(done).unionByName(waiting), ["seq"], "places", partition_by="sensor_id")
        grouped = placed.where("reading is not null").groupBy("sensor_id", F.expr(f"(scan_sum - 1) div {size}").alias("group_index"))
        groups = write_table(
            grouped.agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("reading").alias("total"),
                F.array_sort(F.collect_list(F.struct("seq", "reading"))).alias("readings"),
            ),
            f"{folder}/groups/batch_id={batch_id}",
        )
        last = groups.groupBy("sensor_id").agg(F.max_by(F.struct("group_index", "n", "readings"), "group_index").alias("last"))
        is_complete = F.col("last.n") == size
        state.merge(
            last.select(
                "sensor_id",
                (F.col("last.group_index") + is_complete.cast("bigint")).alias("n_groups"),
                F.when(is_complete, F.array().cast("array<struct<seq:bigint,reading:bigint>>")).otherwise(F.col("last.readings")).alias("readings"),
            ),
            batch_id,
        )

    return step


def complete_groups(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """The groups that :func:`count_windows_step` has completed: ``sensor_id, group_index, readings, avg``."""
    groups = spark.read.schema(GROUPS).parquet(f"{folder}/groups").where(F.col("n") == size)
    return groups.select(
        "sensor_id", "group_index", F.col("readings.reading").alias("readings"), (F.col("total").cast("double") / float(size)).alias("avg")
    )


def open_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state of :func:`count_windows_step`: sensors whose last group is incomplete."""
    return KeyedTable(spark, f"{folder}/state", OPEN_GROUPS, ["sensor_id"]).rows().where(F.size("readings") > 0)


TIMED_READINGS = "sensor_id bigint, seq bigint, reading bigint, arrival_ts timestamp"


def expiring_count_windows_step(folder: str, ttl_ms: int, size: int = 3) -> Step:
    """Groups of ``size`` readings like :func:`count_windows_step`, but an open group expires.

    A group without a reading for over ``ttl_ms`` is dropped, also when its sensor never
    reports again: the last of the values that ``lows`` holds is an arrival time in microseconds,
    and groups that are too old by then leave the state.  So the state holds the sensors of the
    last ``ttl_ms`` only.  Groups are written to ``<folder>/groups``.
    """

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        readings = rows.where("reading is not null").select("sensor_id", "seq", "reading", "arrival_ts")
        known = last_batch_of(rows.sparkSession, f"{folder}/open", batch_id, TIMED_READINGS)
        groups = write_table(
            expiring_groups(readings.unionByName(known), ttl_ms, size=size), f"{folder}/groups/batch_id={batch_id}"
        )
        last = groups.groupBy("sensor_id").agg(F.max_by(F.struct("n", "items", "last_time"), "last_seq").alias("last"))
        is_open = F.col("last.n") < size
        if lows is not None:
            is_open &= F.lit(lows[-1]) - F.col("last.last_time") <= ttl_ms * 1000
        still_open = last.where(is_open).select("sensor_id", F.inline("last.items"))
        still_open.select("sensor_id", "seq", "reading", F.timestamp_micros("_time").alias("arrival_ts")).write.mode("overwrite").parquet(
            f"{folder}/open/batch_id={batch_id}"
        )

    return step


def late_records_step(folder: str, delay_ms: int = 10_000) -> Step:
    """Judges every record once against the watermark that was in force when it arrived.

    The watermark is ``delay_ms`` behind the largest ``event_ms`` of all records before.  That
    one number is the state.  Records are written to ``<folder>/judged`` with
    ``watermark_before_ms`` and ``watermark_ms``, before and after them.
    """

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        top = last_batch_of(rows.sparkSession, f"{folder}/top", batch_id, "top bigint").agg(F.coalesce(F.max("top"), F.lit(0))).first()[0]
        marked = bounded_disorder_watermark(rows, delay_ms)
        at_least = F.lit(top - delay_ms)
        raised = {name: F.greatest(F.col(name), at_least) for name in ("watermark_before_ms", "watermark_ms")}
        judged = write_table(marked.withColumns(raised).drop("max_event_ms"), f"{folder}/judged/batch_id={batch_id}")
        newest = judged.agg(F.greatest(F.max("watermark_ms") + delay_ms, F.lit(top)).alias("top"))
        newest.write.mode("overwrite").parquet(f"{folder}/top/batch_id={batch_id}")

    return step


RECORDS = "line_id bigint, channel_id bigint, arrival_ts timestamp, key string, event_ms bigint, event_ts timestamp"


def _listed(records: DataFrame) -> DataFrame:
    windowed = with_tumbling_window(records, "3 seconds")
    return list_records(windowed, ["key", "window_last_ms", "window_start", "window_end"]).drop("window_last_ms")


def window_listing_step(folder: str, delay_ms: int = 10_000) -> Step:
    """Lists each key's records per 3-second window once the watermark has closed the window.

    Takes raw event lines.  Rejected lines go to ``<folder>/quarantine`` and records to
    :func:`late_records_step`, which tells those that come too late.  The state is the records
    of open windows.  Read the listings with :func:`window_listings`.
    """
    judge = late_records_step(folder, delay_ms)

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        spark = rows.sparkSession
        records, bad = parse_event_lines_once(rows, f"{folder}/parsed/batch_id={batch_id}", "raw")
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        judge(records, batch_id, lows)
        known = last_batch_of(rows.sparkSession, f"{folder}/open", batch_id, RECORDS)
        judged = with_tumbling_window(spark.read.parquet(f"{folder}/judged/batch_id={batch_id}"), "3 seconds")
        in_time = judged.where("window_last_ms > watermark_before_ms").select(*known.columns)
        held = with_tumbling_window(in_time.unionByName(known), "3 seconds")
        watermark = spark.read.parquet(f"{folder}/top/batch_id={batch_id}").first()[0] - delay_ms
        is_closed = F.col("window_last_ms") <= watermark
        held.where(~is_closed).select(*known.columns).write.mode("overwrite").parquet(f"{folder}/open/batch_id={batch_id}")
        _listed(held.where(is_closed)).write.mode("overwrite").parquet(f"{folder}/listings/batch_id={batch_id}")

    return step


LISTINGS = "key string, window_start timestamp, window_end timestamp, n_records bigint, listing string"


def window_listings(spark: SparkSession, folder: str, input_has_ended: bool = False) -> DataFrame:
    """The listings of closed windows, and those of open ones once the input has ended."""
    closed = spark.read.schema(LISTINGS).parquet(f"{folder}/listings").drop("batch_id")
    if not input_has_ended:
        return closed
    with_batch = spark.read.schema(f"{RECORDS}, batch_id bigint").parquet(f"{folder}/open")
    last = spark.read.parquet(f"{folder}/top").agg(F.max("batch_id")).scalar()
    return closed.unionByName(_listed(with_batch.where(F.col("batch_id") == last).drop("batch_id")))


WORD_COUNTS = "window_start timestamp, window_end timestamp, word string, cnt bigint"


def window_counts_step(folder: str, count: Callable[[DataFrame], DataFrame]) -> Step:
    """Writes each window of ``count(rows)`` (see ``WORD_COUNTS``) once, when no row of it can come any more.

    Every batch counts its own rows.  The state is the counts of windows that are still open.
    Rows come in the order of their time in microseconds.  Read the result with :func:`window_counts`.
    """

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        counts = count(rows)
        if batch_id:
            known = rows.sparkSession.read.schema(f"{WORD_COUNTS}, state string").parquet(f"{folder}/windows/batch_id={batch_id - 1}")
            both = counts.unionByName(known.where("state = 'open'").drop("state"))
            counts = both.groupBy("window_start", "window_end", "word").agg(F.sum("cnt").alias("cnt"))
        is_closed = F.lit(True) if lows is None else F.unix_micros("window_end") <= lows[0]
        marked = counts.withColumn("state", F.when(is_closed, "closed").otherwise("open"))
        marked.write.mode("overwrite").partitionBy("state").parquet(f"{folder}/windows/batch_id={batch_id}")

    return step


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The complete windows that :func:`window_counts_step` has written."""
    written = spark.read.schema(f"{WORD_COUNTS}, batch_id bigint, state string").parquet(f"{folder}/windows")
    return written.where("state = 'closed'").drop("batch_id", "state")
