"""Event time over several inputs: held back by the slowest, but not by one that fell silent.

Each input (a channel) has its own watermark, a fixed delay behind the largest event time that
it has sent.  Event time as a whole is where the slowest active channel is.  A channel that has
sent nothing for a while is left out until it speaks again, so that it can't stop the others.
The combined watermark never falls.

Records are taken in the order of arrival.  A batch is cut into ranges of arrival time.  What
each range has to know of those before it is one row per channel, so the ranges are judged in
parallel.  The same rows, after the last range, are the state for the next batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.parse import parse_event_lines_once
from eventide.operators.scan import default_ranges
from eventide.operators.windows import with_tumbling_window
from eventide.session import write_table
from eventide.streaming.in_order import Step, last_batch_of

LOWEST = -(2**63)

CHANNELS = "channel_id bigint, last_us bigint, top_ms bigint"


def slowest_active(records: pd.DataFrame, known: pd.DataFrame, idle_us: int) -> np.ndarray:
    """Before each record, the smallest of the largest event times of all active channels.

    ``records`` (``channel_id, arrived_us, event_ms``) are in order.  ``known`` tells when each
    channel was last heard before them (``last_us``), and its largest event time (``top_ms``).
    Where no channel is active, the result is the lowest number.
    """
    arrived, events, channel = (records[name].to_numpy(np.int64) for name in ("arrived_us", "event_ms", "channel_id"))
    least = np.full(len(records), 2**63 - 1)
    before = {row.channel_id: (row.last_us, row.top_ms) for row in known.itertuples()}
    for number in set(channel.tolist()) | before.keys():
        last_us, top_ms = before.get(number, (LOWEST, LOWEST))
        own = np.flatnonzero(channel == number)
        heard = np.append(last_us, arrived[own])
        tops = np.maximum.accumulate(np.append(top_ms, events[own]))
        # The number of this channel's records before each record.
        place = np.searchsorted(own, np.arange(len(records)))
        is_active = (heard[place] != LOWEST) & (heard[place] >= arrived - idle_us)
        least = np.where(is_active, np.minimum(least, np.maximum(tops[place], 0)), least)
    return np.where(least == 2**63 - 1, LOWEST, least)


def _known_before(ranged: DataFrame, state: DataFrame) -> DataFrame:
    """``range, channel_id, last_us, top_ms``: each channel as every later range finds it."""
    own = ranged.groupBy("range", "channel_id").agg(F.max("arrived_us").alias("last_us"), F.max("event_ms").alias("top_ms"))
    heard = own.unionByName(state.withColumn("range", F.lit(-1)))
    order = Window.partitionBy("channel_id").orderBy("range")
    so_far = heard.select(
        "channel_id",
        F.max("last_us").over(order).alias("last_us"),
        F.max("top_ms").over(order).alias("top_ms"),
        "range",
        F.coalesce(F.lead("range").over(order), ranged.agg(F.max("range") + 1).scalar(), F.lit(0)).alias("until"),
    )
    return so_far.select("channel_id", "last_us", "top_ms", F.explode(F.sequence(F.col("range") + 1, F.greatest("until", F.col("range") + 1))).alias("range"))


def merged_inputs_step(folder: str, delay_ms: int = 10_000, idle_ms: int = 60_000, size: str = "3 seconds") -> Step:
    """Counts each key's records per window, in time and late, with event time over all channels.

    Takes raw event lines; rejected ones go to ``<folder>/quarantine``.  Every batch writes the
    counts of its own records.  Add them up with :func:`merged_window_counts`.
    """

    def judge(records: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        records = records.sort_values(["arrived_us", "line_id"], kind="stable")
        least = slowest_active(records, known, idle_ms * 1000)
        return records[["range", "key", "event_ms"]].assign(least=np.maximum.accumulate(least) if len(least) else least)

    def step(rows: DataFrame, batch_id: int, lows: tuple | None) -> None:
        spark = rows.sparkSession
        records, bad = parse_event_lines_once(rows, f"{folder}/parsed/batch_id={batch_id}", "normalized")
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        in_range = F.col("event_ts").between("0001-01-01", "9999-12-31 23:59:59.999")
        timed = records.where(in_range).select("line_id", "channel_id", "key", "event_ms", F.unix_micros("arrival_ts").alias("arrived_us"))
        placed = timed.repartitionByRange(default_ranges(rows), "arrived_us", "line_id").withColumn("range", F.spark_partition_id())
        ranged = write_table(placed, f"{folder}/ranged/batch_id={batch_id}")
        channels = last_batch_of(spark, f"{folder}/channels", batch_id, CHANNELS)
        known = write_table(_known_before(ranged, channels), f"{folder}/known/batch_id={batch_id}")
        judged = write_table(
            ranged.groupBy("range").cogroup(known.groupBy("range")).applyInPandas(judge, "range int, key string, event_ms bigint, least bigint"),
            f"{folder}/judged/batch_id={batch_id}",
        )

        # What the ranges before have reached holds in every later one.
        top = last_batch_of(spark, f"{folder}/top", batch_id, "top bigint").agg(F.max("top")).first()[0] or 0
        reached = judged.groupBy("range").agg(F.max("least").alias("reached"))
        earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        before = reached.select(F.col("range"), F.greatest(F.max("reached").over(earlier), F.lit(top)).alias("before"))
        marked = with_tumbling_window(judged.join(F.broadcast(before), "range"), size)
        is_late = F.col("window_last_ms") <= F.greatest("least", "before") - delay_ms
        counts = marked.groupBy("key", "window_start", "window_end").agg(F.count_if(~is_late).alias("cnt"), F.count_if(is_late).alias("late_cnt"))
        counts.write.mode("overwrite").parquet(f"{folder}/counts/batch_id={batch_id}")

        heard = ranged.groupBy("channel_id").agg(F.max("arrived_us").alias("last_us"), F.max("event_ms").alias("top_ms"))
        both = heard.unionByName(channels).groupBy("channel_id").agg(F.max("last_us").alias("last_us"), F.max("top_ms").alias("top_ms"))
        both.write.mode("overwrite").parquet(f"{folder}/channels/batch_id={batch_id}")
        newest = judged.agg(F.greatest(F.max("least"), F.lit(top)).alias("top"))
        newest.write.mode("overwrite").parquet(f"{folder}/top/batch_id={batch_id}")

    return step


def merged_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``key, window_start, window_end, cnt, late_cnt`` over all batches so far."""
    schema = "key string, window_start timestamp, window_end timestamp, cnt bigint, late_cnt bigint"
    counts = spark.read.schema(schema).parquet(f"{folder}/counts")
    return counts.groupBy("key", "window_start", "window_end").agg(F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))
