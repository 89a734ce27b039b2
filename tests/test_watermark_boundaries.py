"""Spark's own watermark boundaries in append mode, one row per micro-batch.

These pin the streaming behaviour the stream jobs rely on: a window closes when the
watermark reaches its end, a late row in the next batch still counts, one batch later
it is dropped, and a row behind the watermark counts while its window is open.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.streaming.runner import run_until_caught_up

CASES = [
    ([62000, 72999], {}),
    ([62000, 73000], {60000: 1}),
    ([62000, 73000, 61000], {60000: 2}),
    ([62000, 73000, 74000, 61000], {60000: 1}),
    ([74000, 74001, 63500, 90000], {63000: 1, 72000: 2}),
]


@pytest.mark.parametrize("events, emitted", CASES)
def test_tumbling_three_seconds_with_ten_second_delay(spark, scratch_dir, events, emitted):
    src = f"{scratch_dir}/in"
    for i, ms in enumerate(events):
        spark.createDataFrame([(1, ms)], "key long, event_ms long").coalesce(1).write.parquet(f"{src}/part{i:03d}")
    stream = (
        spark.readStream.schema("key long, event_ms long").option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(src)
    )
    counts = (
        stream.withColumn("ts", F.timestamp_millis("event_ms"))
        .withWatermark("ts", "10 seconds")
        .groupBy(F.window("ts", "3 seconds").alias("w"))
        .count()
        .select(F.unix_millis("w.start").alias("start_ms"), "count")
    )
    out = f"{scratch_dir}/out"
    writer = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{scratch_dir}/cp").option("path", out)
    )
    run_until_caught_up(writer)
    got = {r.start_ms: r["count"] for r in spark.read.schema("start_ms long, count long").parquet(out).collect()}
    assert got == emitted
