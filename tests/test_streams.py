"""Streams agree with tables, also when stopped and restarted from their checkpoint.

Input rows are written as several files that are moved into the stream's folder in
steps; each step is one bounded run that stops once it has caught up.
"""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from eventide.streaming import jobs
from eventide.streaming.runner import END_MARKER_TIME, append_end_marker, current_table, marker_stream
from eventide.streaming.runner import run_until_caught_up

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)


def _write_parts(spark, rows, schema, folder, start=0):
    """Write each chunk of rows as its own file, in order, into ``folder``."""
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{folder}/part{start + i:03d}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(
        folder
    )


READINGS = "seq long, sensor_id long, reading long, arrival_ts timestamp"


def test_upserts_and_dedupe_across_restarts(spark, scratch_dir):
    rows = [(seq, seq % 3, seq * 10 if seq % 4 else None, T0) for seq in range(30)]
    src = f"{scratch_dir}/in"
    _write_parts(spark, [rows[:10], rows[10:20]], READINGS, src)
    log, cp = f"{scratch_dir}/log", f"{scratch_dir}/cp"
    run_until_caught_up(jobs.running_totals_stream(_stream(spark, src, READINGS), log, cp))
    _write_parts(spark, [rows[20:]], READINGS, src, start=2)
    run_until_caught_up(jobs.running_totals_stream(_stream(spark, src, READINGS), log, cp))
    got = {r.sensor_id: (r.readings, r.total, r.last_seq) for r in current_table(spark, log, "sensor_id long, readings long, total long, last_seq long").collect()}
    expected = {}
    for seq, key, value, _ in rows:
        n, total, last = expected.get(key, (0, None, -1))
        if value is not None:
            n, total = n + 1, (total or 0) + value
        expected[key] = (n, total, max(last, seq))
    assert got == expected


def test_order_status_ignores_older_late_events_and_copies(spark, scratch_dir):
    schema = (
        "event_id long, order_id long, status string, product_types array<string>, amount_cents long, "
        "event_ts timestamp, arrival_ts timestamp"
    )
    t = lambda s: T0 + dt.timedelta(seconds=s)
    first = [(1, 100, "created", ["a"], 5, t(0), t(0)), (2, 100, "Paid ", ["a"], 5, t(5), t(6))]
    second = [(2, 100, "Paid ", ["a"], 5, t(5), t(6)), (3, 100, "COMPLETED", ["a"], 5, t(9), t(9)),
              (4, 200, "created", [], None, t(1), t(30))]
    late = [(1, 100, "created", ["a"], 5, t(0), t(0))]
    src, log, cp = f"{scratch_dir}/in", f"{scratch_dir}/log", f"{scratch_dir}/cp"
    _write_parts(spark, [first], schema, src)
    run_until_caught_up(jobs.order_status_stream(_stream(spark, src, schema), log, cp))
    _write_parts(spark, [second, late], schema, src, start=1)
    run_until_caught_up(jobs.order_status_stream(_stream(spark, src, schema), log, cp))
    got = {r.order_id: (r.status, r.status_ts, r.events) for r in current_table(spark, log, "order_id long, status string, status_ts timestamp, events long").collect()}
    assert got == {100: ("completed", t(9), 3), 200: ("created", t(1), 1)}


def test_dedupe_writes_each_id_once(spark, scratch_dir):
    schema = "log_id long, note string"
    src, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    _write_parts(spark, [[(1, "a"), (2, "b"), (1, "a")]], schema, src)
    run_until_caught_up(jobs.dedupe_stream(_stream(spark, src, schema), "log_id", out, cp))
    _write_parts(spark, [[(2, "b"), (3, "c")]], schema, src, start=1)
    run_until_caught_up(jobs.dedupe_stream(_stream(spark, src, schema), "log_id", out, cp))
    assert sorted(r.log_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


LINES = "line_id long, channel_id long, arrival_ts timestamp, line string"


def test_sliding_word_count_stream_emits_every_window_once(spark, scratch_dir):
    lines = [(i, 1, T0 + dt.timedelta(seconds=3 * i), text) for i, text in
             enumerate(["a b", "B c", None, "", "a", "c c", "d"])]
    src, out, cp, markers = (f"{scratch_dir}/{n}" for n in ("in", "out", "cp", "markers"))
    _write_parts(spark, [lines[:3], lines[3:5]], LINES, src)
    schema = spark.createDataFrame([], LINES).schema

    def build():
        stream = _stream(spark, src, LINES).unionByName(marker_stream(spark, markers, schema))
        return jobs.sliding_word_count_stream(stream, out, cp)

    run_until_caught_up(build())
    # Stopped; more lines arrive and the job resumes from its checkpoint.
    _write_parts(spark, [lines[5:]], LINES, src, start=2)
    run_until_caught_up(build())
    partial = spark.read.parquet(out).count()
    append_end_marker(spark, markers, {"line_id": -1, "arrival_ts": END_MARKER_TIME, "line": ""}, schema)
    run_until_caught_up(build())
    got = sorted((r.window_start, r.word, r.cnt) for r in spark.read.parquet(out).collect())
    batch = spark.createDataFrame(lines, LINES)
    from eventide.plans.words import sliding_word_counts

    expected = sorted((r.window_start, r.word, r.cnt) for r in sliding_word_counts(batch).collect())
    assert got == expected
    assert partial < len(expected)


def test_restartable_parse_writes_each_line_once(spark, scratch_dir):
    schema = "line_id long, channel_id long, arrival_ts timestamp, raw string"
    lines = [(1, 1, T0, " K,12"), (2, 1, T0, "k,x"), (3, 1, T0, "k,12,x"), (4, 2, T0, "k,13")]
    src, out, bad, cp = (f"{scratch_dir}/{n}" for n in ("in", "out", "bad", "cp"))
    _write_parts(spark, [lines[:2]], schema, src)
    run_until_caught_up(jobs.parse_to_table(_stream(spark, src, schema), out, bad, cp, "filtered"))
    _write_parts(spark, [lines[2:]], schema, src, start=1)
    run_until_caught_up(jobs.parse_to_table(_stream(spark, src, schema), out, bad, cp, "filtered"))
    run_until_caught_up(jobs.parse_to_table(_stream(spark, src, schema), out, bad, cp, "filtered"))
    got = sorted((r.line_id, r.key) for r in spark.read.parquet(out).collect())
    assert got == [(1, "K"), (4, "k")]
    assert [(r.line_id, r.reason) for r in spark.read.parquet(bad).collect()] == [(2, "bad_number")]


def test_text_line_stream_keeps_lines_untouched(spark, scratch_dir):
    from eventide.sources.lines import text_line_stream

    folder = f"{scratch_dir}/text"
    import os

    os.makedirs(folder)
    # Made-up lines for the test, with blanks and case that must survive.
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as handle:
        handle.write(" Key,12\nk,13 \n\nHello World\n")
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    run_until_caught_up(jobs.copy_stream(text_line_stream(spark, folder), out, cp))
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == sorted([" Key,12", "k,13 ", "", "Hello World"])


def test_combined_watermark_follows_the_slowest_input(spark, scratch_dir):
    schema = "key string, ts timestamp"
    fast_dir, slow_dir = f"{scratch_dir}/fast", f"{scratch_dir}/slow"
    _write_parts(spark, [[("a", T0 + dt.timedelta(minutes=30))]], schema, fast_dir)
    _write_parts(spark, [[("b", T0 + dt.timedelta(minutes=1))]], schema, slow_dir)
    combined = jobs.union_with_input_watermarks(
        [_stream(spark, fast_dir, schema), _stream(spark, slow_dir, schema)], "ts", "10 seconds"
    )
    counts = combined.groupBy(F.window("ts", "1 minute")).count()
    query = (
        counts.writeStream.format("memory").queryName("combined_watermark").outputMode("append")
        .option("checkpointLocation", f"{scratch_dir}/cp").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    watermark = query.lastProgress["eventTime"]["watermark"]
    expected = (T0 + dt.timedelta(minutes=1) - dt.timedelta(seconds=10)).strftime("%Y-%m-%dT%H:%M:%S")
    assert watermark.startswith(expected)


ACTIONS = "action_id long, user_id long, action_type string, item_ref string, event_ts timestamp, arrival_ts timestamp"


def test_keyed_counts_and_distinct_pairs_across_restarts(spark, scratch_dir):
    first = [(1, 10, "view", None, T0, T0), (2, 10, " VIEW", "sku-1", T0, T0), (3, 11, "click", None, T0, T0)]
    second = [(2, 10, " VIEW", "sku-1", T0, T0), (4, 10, "Click", None, T0, T0), (5, 12, "share ", None, T0, T0)]
    src = f"{scratch_dir}/in"
    log, cp = f"{scratch_dir}/log", f"{scratch_dir}/cp"
    pairs_out, pairs_cp = f"{scratch_dir}/pairs", f"{scratch_dir}/pairs_cp"
    _write_parts(spark, [first], ACTIONS, src)
    run_until_caught_up(jobs.keyed_counts_stream(_stream(spark, src, ACTIONS), log, cp))
    run_until_caught_up(jobs.distinct_pairs_stream(_stream(spark, src, ACTIONS), pairs_out, pairs_cp))
    _write_parts(spark, [second], ACTIONS, src, start=1)
    run_until_caught_up(jobs.keyed_counts_stream(_stream(spark, src, ACTIONS), log, cp))
    run_until_caught_up(jobs.distinct_pairs_stream(_stream(spark, src, ACTIONS), pairs_out, pairs_cp))
    counts = {(r.user_id, r.action_type): r.n for r in current_table(spark, log, "user_id long, action_type string, n long").collect()}
    assert counts == {(10, "view"): 2, (10, "click"): 1, (11, "click"): 1, (12, "share"): 1}
    pairs = sorted((r.user_id, r.action_type) for r in spark.read.parquet(pairs_out).collect())
    assert pairs == [(10, "click"), (10, "view"), (11, "click"), (12, "share")]


def test_state_is_kept_on_disk_and_copies_are_dropped_however_late(spark, scratch_dir):
    schema = "log_id long, arrival_ts timestamp"
    src, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    usual = spark.conf.get("spark.sql.shuffle.partitions")

    def run():
        run_until_caught_up(jobs.dedupe_stream(_stream(spark, src, schema), "log_id", out, cp), spark=spark, state_partitions=2)

    _write_parts(spark, [[(i, T0) for i in range(500)]], schema, src)
    run()
    # Copies arrive months later, in another run.
    _write_parts(spark, [[(i, T0 + dt.timedelta(days=200)) for i in range(490, 510)]], schema, src, start=1)
    run()
    assert sorted(row.log_id for row in spark.read.parquet(out).collect()) == list(range(510))
    assert glob.glob(f"{cp}/state/0/*/*.zip") or glob.glob(f"{cp}/state/0/*/*.changelog")
    assert len(glob.glob(f"{cp}/state/0/[0-9]*")) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
