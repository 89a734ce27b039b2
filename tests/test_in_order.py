"""Ordered results over files that come in any order, batch by batch and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventide.operators.keyed import count_windows, count_windows_with_expiry
from eventide.plans.words import sliding_word_counts
from eventide.streaming import in_order
from eventide.streaming.runner import run_until_caught_up

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)
READINGS = "seq long, sensor_id long, reading long, arrival_ts timestamp"
LINES = "line_id long, channel_id long, arrival_ts timestamp, raw string"


class Feed:
    """A folder of single-row-group files that a job reads one file per batch."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema, self.files = spark, folder, schema, 0

    def add(self, *files):
        for rows in files:
            self.files += 1
            self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(f"{self.folder}/in/part{self.files:03d}")

    def run(self, columns, bound, step):
        read = self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        stream = read.parquet(f"{self.folder}/in")
        run_until_caught_up(in_order.process_in_order(stream, columns, self.folder, bound, step))


def _readings(n=120):
    draw = random.Random(3)
    # Sensor 1 holds a third of all rows, and sensors fall silent for a while.
    return [
        (seq, draw.choice([1, 1, 2, 3, 4, 5]), draw.choice([None, 1, 5, 10**11]), T0 + dt.timedelta(seconds=20 * seq + (900 if seq > 60 else 0)))
        for seq in range(n)
    ]


def test_groups_are_completed_batch_by_batch_from_saved_state(spark, scratch_dir):
    rows = _readings()
    feed = Feed(spark, scratch_dir, READINGS)
    wait = in_order.behind_newest("seq", -1)
    step = in_order.count_windows_step(scratch_dir)
    found = lambda: sorted(map(tuple, in_order.complete_groups(spark, scratch_dir).select("sensor_id", "group_index", "avg").collect()))
    expected = lambda part: sorted(map(tuple, count_windows(spark.createDataFrame(part, READINGS)).collect()))
    feed.add(rows[:50])
    feed.run(["seq"], wait, step)
    assert found() == expected(rows[:50])
    # Stopped in the middle of groups.  What was read is gone, so only the state can continue them.
    feed.add(rows[50:51], rows[51:])
    feed.run(["seq"], wait, step)
    assert found() == expected(rows)
    pending = {row.sensor_id: row.n_groups * 3 + len(row.readings) for row in in_order.open_groups(spark, scratch_dir).collect()}
    counts: dict = {}
    for _, sensor, reading, _ in rows:
        counts[sensor] = counts.get(sensor, 0) + (reading is not None)
    assert pending == {sensor: n for sensor, n in counts.items() if n % 3}


def test_rows_wait_for_files_that_hold_earlier_ones(spark, scratch_dir):
    rows = _readings(60)
    feed = Feed(spark, scratch_dir, READINGS)
    feed.add(rows[:10], rows[40:], rows[10:40])
    table = spark.read.schema(READINGS).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/in")
    seen = []

    def step(ready, batch_id, lows):
        seen.append(sorted(row.seq for row in ready.collect()))

    feed.run(["seq"], in_order.until_all_files(table, ["seq"], scratch_dir), step)
    assert seen == [list(range(10)), [], list(range(10, 60))]


@pytest.mark.parametrize("shuffled", [False, True])
def test_open_groups_expire_and_leave_the_state(spark, scratch_dir, shuffled):
    rows = _readings()
    feed = Feed(spark, scratch_dir, READINGS)
    files = [rows[:30], rows[30:61], rows[61:63], rows[63:]]
    feed.add(*(files[::-1] if shuffled else files))
    table = spark.read.schema(READINGS).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/in")
    columns = ["seq", "unix_micros(arrival_ts)"]
    feed.run(columns, in_order.until_all_files(table, columns, scratch_dir), in_order.expiring_count_windows_step(scratch_dir, 600_000))
    groups = spark.read.parquet(f"{scratch_dir}/groups").where("n = 3").selectExpr("sensor_id", "last_seq", "total / 3.0D")
    expected = count_windows_with_expiry(spark.createDataFrame(rows, READINGS), 600_000)
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, expected.collect()))
    if not shuffled:
        # After the second file, everybody has been silent for 15 minutes.
        assert spark.read.parquet(f"{scratch_dir}/open/batch_id=1").count() == 0


def test_each_window_is_listed_once_when_it_closes(spark, scratch_dir):
    seconds = [5, 6, 30, 4, 31, 50, 49, 2, 90]
    lines = [(i, 1, T0 + dt.timedelta(seconds=i), f"k,{1000 * s}") for i, s in enumerate(seconds)] + [(99, 1, T0, "bad")]
    feed = Feed(spark, scratch_dir, LINES)
    wait = in_order.behind_newest("unix_micros(arrival_ts)", -1)
    step = in_order.window_listing_step(scratch_dir)
    listed = lambda **end: {row.window_start.second + 60 * row.window_start.minute: row.n_records for row in in_order.window_listings(spark, scratch_dir, **end).collect()}
    feed.add(lines[:3] + lines[9:])
    feed.run(["unix_micros(arrival_ts)"], wait, step)
    assert listed() == {3: 1, 6: 1}
    feed.add(lines[3:6], lines[6:9])
    feed.run(["unix_micros(arrival_ts)"], wait, step)
    # The records of 4 s and 2 s come after their windows have closed.
    assert listed() == {3: 1, 6: 1, 30: 2, 48: 2}
    assert listed(input_has_ended=True) == {3: 1, 6: 1, 30: 2, 48: 2, 90: 1}
    assert [row.reason for row in spark.read.parquet(f"{scratch_dir}/quarantine").collect()] == ["too_few_fields"]


def test_word_counts_are_written_once_when_their_window_is_complete(spark, scratch_dir):
    lines = [(i, T0 + dt.timedelta(seconds=3 * i), f"a w{i % 2} a") for i in range(12)] + [(50, None, "never"), (51, T0, None)]
    schema = "line_id long, arrival_ts timestamp, line string"
    feed = Feed(spark, scratch_dir, schema)
    column, step = ["unix_micros(arrival_ts)"], in_order.window_counts_step(scratch_dir, sliding_word_counts)
    found = lambda: sorted(map(tuple, in_order.window_counts(spark, scratch_dir).collect()))
    expected = sorted(map(tuple, sliding_word_counts(spark.createDataFrame(lines, schema)).collect()))
    feed.add(lines[:5] + lines[12:])
    feed.run(column, in_order.behind_newest(column[0], -1), step)
    # The newest line came after 12 seconds.
    assert found() == [row for row in expected if row[1] <= T0 + dt.timedelta(seconds=12)] != []
    feed.add(lines[5:9], lines[9:])
    feed.run(column, lambda rows, batch_id: None if batch_id == 2 else (int(1e15),), step)
    assert found() == expected
