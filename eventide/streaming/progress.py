"""Progress of event-time windows, minute by minute, as a table that grows while a stream runs.

Spark's own progress events describe micro-batches, whose borders differ from run to run.  This
report describes minutes of arrival, so it is the same however the input was cut into batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import parse_event_lines_once
from eventide.operators.windows import with_tumbling_window
from eventide.session import write_table
from eventide.streaming.in_order import Step, last_batch_of, late_records_step

#: The minute in which a line arrived.  Lines must be handed over in its order, so that a
#: batch holds whole minutes.
MINUTE = "(unix_seconds(arrival_ts) - pmod(unix_seconds(arrival_ts), 60)) div 60"

OPEN_WINDOWS = "key string, window_last_ms bigint"
REPORT = "minute bigint, records bigint, late_records bigint, watermark_ms bigint, windows_closed bigint, windows_open bigint"


def window_progress_step(folder: str, delay_ms: int = 10_000, size: str = "3 seconds") -> Step:
    """Reports, for each minute of arrival, what came in and how far windows have closed.

    Takes raw event lines in the order of ``MINUTE``; rejected ones go to
    ``<folder>/quarantine``.  A window here belongs to one key.  It is open from its first
    record in time until the watermark, ``delay_ms`` behind the largest event time, has passed
    its last millisecond.  The state is the open windows.  Only one row per minute of a batch
    comes to the driver.  Read the report with :func:`progress_report`.
    """
    judge = late_records_step(folder, delay_ms)

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        spark = rows.sparkSession
        records, bad = parse_event_lines_once(rows, f"{folder}/parsed/batch_id={batch_id}", "raw")
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        judge(records, batch_id, lows)
        judged = with_tumbling_window(spark.read.parquet(f"{folder}/judged/batch_id={batch_id}"), size)
        judged = judged.withColumn("minute", F.expr(MINUTE))
        is_late = F.col("window_last_ms") <= F.col("watermark_before_ms")
        minutes = (
            judged.groupBy("minute")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(is_late).alias("late_records"), F.max("watermark_ms").alias("watermark_ms"))
            .toPandas()
            .sort_values("minute", ignore_index=True)
        )
        numbers, reached = minutes["minute"].to_numpy(np.int64), minutes["watermark_ms"].to_numpy(np.int64)

        @F.arrow_udf("bigint")
        def closing_minute(last_ms: pa.Array) -> pa.Array:
            place = np.searchsorted(reached, last_ms.to_numpy())
            return pa.array(np.append(numbers, 0)[place], mask=place == len(numbers))

        known = last_batch_of(spark, f"{folder}/open_windows", batch_id, OPEN_WINDOWS)
        seen = judged.where(~is_late).select("key", "window_last_ms", F.col("minute").alias("opened"))
        both = seen.unionByName(known.withColumn("opened", F.lit(None).cast("bigint")))
        # A window that was open before this batch is not opened again.
        is_new = F.count("opened") == F.count(F.lit(1))
        windows = write_table(
            both.groupBy("key", "window_last_ms").agg(F.when(is_new, F.min("opened")).alias("opened")).withColumn("closed", closing_minute("window_last_ms")),
            f"{folder}/windows/batch_id={batch_id}",
        )
        windows.where("closed is null").select("key", "window_last_ms").write.mode("overwrite").parquet(f"{folder}/open_windows/batch_id={batch_id}")

        changes = {
            name: windows.groupBy(name).count().where(F.col(name).isNotNull()).toPandas().set_index(name)["count"] for name in ("opened", "closed")
        }
        opened, closed = (minutes["minute"].map(changes[name]).fillna(0).astype("int64") for name in ("opened", "closed"))
        report = minutes.assign(windows_closed=closed, windows_open=known.count() + (opened - closed).cumsum())
        spark.createDataFrame(report, REPORT).write.mode("overwrite").parquet(f"{folder}/report/batch_id={batch_id}")

    return step


def progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report so far: ``minute_start`` and the columns that :func:`window_progress_step` counts."""
    report = spark.read.schema(REPORT).parquet(f"{folder}/report")
    return report.select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "records", "late_records", "watermark_ms", "windows_closed", "windows_open"
    )
