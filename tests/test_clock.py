"""Clock ticks close windows and raise alerts on a quiet stream, and later data still counts."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql.streaming import StreamingQueryListener

from eventide.streaming import clock, jobs
from eventide.streaming.runner import run_until_caught_up

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)
CALLS = "log_id long, service string, status int, arrival_ts timestamp"
READINGS = "sensor_id long, seq long, reading long, arrival_ts timestamp"


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


class Feed:
    """Two folders that a stream reads: rows, and ticks of the clock."""

    def __init__(self, spark, folder, schema, build):
        self.spark, self.folder, self.schema, self.build = spark, folder, schema, build
        self.add([])
        self.tick()

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/rows")

    def tick(self, *seconds):
        ticks = self.spark.createDataFrame([(_at(s),) for s in seconds], "arrival_ts timestamp")
        ticks.coalesce(1).write.mode("append").parquet(f"{self.folder}/ticks")

    def results(self):
        """Starts the stream, or resumes it, and returns everything that it has written."""
        read = self.spark.readStream
        found = self.build(read.schema(self.schema).parquet(f"{self.folder}/rows"), read.schema("arrival_ts timestamp").parquet(f"{self.folder}/ticks"))
        run_until_caught_up(jobs.copy_stream(found, f"{self.folder}/out", f"{self.folder}/cp"), spark=self.spark, state_partitions=2)
        return sorted(tuple(row) for row in self.spark.read.schema(found.schema).parquet(f"{self.folder}/out").collect())


def test_windows_close_without_data_and_count_again_later(spark, scratch_dir):
    feed = Feed(spark, scratch_dir, CALLS, lambda rows, ticks: clock.recent_calls(rows, ticks, "1 second"))
    feed.add([(1, "a", 200, _at(1)), (2, "a", 503, _at(2)), (2, "a", 503, _at(2))])
    assert feed.results() == []
    feed.tick(20)
    first = [(_at(-5), _at(5), "a", 2, 1), (_at(0), _at(10), "a", 2, 1)]
    assert feed.results() == first
    feed.add([(3, "a", None, _at(601))])
    feed.tick(620)
    assert feed.results() == first + [(_at(595), _at(605), "a", 1, 0), (_at(600), _at(610), "a", 1, 0)]


def test_odd_calls_and_copies_across_runs(spark, scratch_dir):
    """A null id is an id, a null service a service, and a call without a time is left out."""
    feed = Feed(spark, scratch_dir, CALLS, lambda rows, ticks: clock.recent_calls(rows, ticks, "1 minute"))
    calls = [(None, "a", 500, _at(1)), (None, "a", 500, _at(1)), (1, None, 599, _at(21)), (1, None, 599, _at(22)), (2, "a", 200, None)]
    feed.add(calls)
    assert feed.results() == []
    feed.add(calls[:3])
    feed.tick(200)
    expected = [(-5, "a", 1, 1), (0, "a", 1, 1), (15, None, 2, 2), (20, None, 2, 2)]
    assert feed.results() == [(_at(s), _at(s + 10), *counts) for s, *counts in expected]


def test_state_is_written_without_a_lookup_to_count_rows(spark, scratch_dir):
    """The count of state rows is a metric that costs one more lookup for each row, so it stays 0."""
    feed = Feed(spark, scratch_dir, CALLS, lambda rows, ticks: clock.recent_calls(rows, ticks, "1 minute"))
    feed.add([(i, "a", 200, _at(1)) for i in range(20)])
    seen = []

    class Progress(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            seen.extend((state.numRowsUpdated, state.numRowsTotal) for state in event.progress.stateOperators)

        def onQueryTerminated(self, event):
            seen.append(None)

    listener = Progress()
    spark.streams.addListener(listener)
    try:
        feed.results()
        deadline = time.monotonic() + 30
        while None not in seen and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    states = [state for state in seen if state]
    assert max(updated for updated, _ in states) == 20
    assert {total for _, total in states} == {0}


def test_a_silent_sensor_raises_one_alert_per_silence(spark, scratch_dir):
    feed = Feed(spark, scratch_dir, READINGS, lambda rows, ticks: clock.silences(rows, ticks, "1 second", "sensor_id", 60_000))
    feed.add([(1, 1, None, _at(0)), (1, 2, 5, _at(60)), (2, 3, 5, _at(60))])
    feed.tick(121)
    assert feed.results() == []
    feed.tick(122)
    assert feed.results() == [(1, _at(60), _at(120)), (2, _at(60), _at(120))]
    feed.add([(1, 4, 1, _at(300))])
    feed.tick(400)
    assert feed.results() == [(1, _at(60), _at(120)), (1, _at(300), _at(360)), (2, _at(60), _at(120))]
