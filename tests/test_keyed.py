"""Keyed state in table form: count windows, running folds, keyed maps and distinct."""

from __future__ import annotations

import datetime as dt
import glob
import random

from eventide.operators.keyed import (
    count_windows,
    count_windows_with_expiry,
    first_seen,
    keyed_map,
    running_aggregate,
    running_reduce,
)
from eventide.plans.monitoring import count_window_average_ttl
from eventide.session import shared_dir

# Six (key, value) pairs in arrival order, as in the value-state demo.
PAIRS = [(1, 3), (1, 7), (2, 4), (1, 5), (2, 3), (2, 5)]


def _readings(spark, pairs):
    rows = [(seq, key, value) for seq, (key, value) in enumerate(pairs)]
    return spark.createDataFrame(rows, "seq long, sensor_id long, reading long")


def test_average_of_every_three(spark):
    out = count_windows(_readings(spark, PAIRS)).collect()
    assert sorted((r.sensor_id, r.group_index, r.avg) for r in out) == [(1, 0, 5.0), (2, 0, 4.0)]


def test_incomplete_groups_wait_and_state_is_cleared(spark):
    assert count_windows(_readings(spark, PAIRS + [(1, 10), (1, 20)])).count() == 2
    out = count_windows(_readings(spark, PAIRS + [(1, 10), (1, 20), (1, 30)])).collect()
    assert sorted((r.sensor_id, r.group_index, r.avg) for r in out) == [(1, 0, 5.0), (1, 1, 20.0), (2, 0, 4.0)]


def test_buffer_keeps_values_in_order_and_skips_nulls(spark):
    rows = [(0, 1, 3), (1, 1, None), (2, 1, 7), (3, 1, 5), (4, 1, 9)]
    df = spark.createDataFrame(rows, "seq long, sensor_id long, reading long")
    out = count_windows(df, keep_values=True).collect()
    assert [(r.readings, r.avg) for r in out] == [([3, 7, 5], 5.0)]


def test_groups_per_key_is_count_div_three(spark):
    rng = random.Random(11)
    pairs = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(100)) for _ in range(400)]
    per_key = {}
    for key, _ in pairs:
        per_key[key] = per_key.get(key, 0) + 1
    out = count_windows(_readings(spark, pairs)).groupBy("sensor_id").count().collect()
    assert {r.sensor_id: r["count"] for r in out} == {k: c // 3 for k, c in per_key.items() if c >= 3}


def test_running_reduce_and_aggregate(spark):
    df = spark.createDataFrame(
        [(0, 1, 3), (1, 1, None), (2, 2, 4), (3, 1, 5)], "seq long, sensor_id long, reading long"
    )
    assert sorted((r.seq, r.running_total) for r in running_reduce(df).collect()) == [(0, 3), (2, 4), (3, 8)]
    agg = sorted((r.seq, r.running_count, r.running_mean) for r in running_aggregate(df).collect())
    assert agg == [(0, 1, 3.0), (2, 1, 4.0), (3, 2, 4.0)]


def test_keyed_map_counts_copies_once(spark):
    rows = [(1, 10, "view"), (1, 10, "view"), (2, 10, "view"), (3, 10, "click"), (4, 11, "view")]
    df = spark.createDataFrame(rows, "action_id long, user_id long, action_type string")
    out = {r.user_id: (r.m, r.n) for r in keyed_map(df, "user_id", "action_type", "action_id", "m", "n").collect()}
    assert out == {10: ({"click": 1, "view": 2}, 3), 11: ({"view": 1}, 1)}


def test_first_seen(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    rows = [(10, "view", t0 + dt.timedelta(seconds=5)), (10, "view", t0), (11, "view", t0)]
    df = spark.createDataFrame(rows, "user_id long, action_type string, event_ts timestamp")
    out = sorted((r.user_id, r.first) for r in first_seen(df, ["user_id", "action_type"], "event_ts", "first").collect())
    assert out == [(10, t0), (11, t0)]


def test_open_groups_expire_in_a_sensor_that_spans_many_ranges(spark):
    drawn = random.Random(3)
    at, rows, expected, group = dt.datetime(2026, 3, 14), [], [], []
    for seq in range(2_000):
        pause = drawn.choice([1, 30, 60, 61])
        at += dt.timedelta(seconds=pause)
        value = drawn.choice([None, 1, 2, 6])
        rows.append((seq, 1, value, at))
        if value is None:
            continue
        if group and at - group[-1][1] > dt.timedelta(seconds=60):
            group = []
        group.append((value, at))
        if len(group) == 3:
            expected.append((1, seq, sum(v for v, _ in group) / 3))
            group = []
    readings = spark.createDataFrame(rows, "seq long, sensor_id long, reading long, arrival_ts timestamp")
    assert sorted(map(tuple, count_windows_with_expiry(readings, ttl_ms=60_000).collect())) == expected


def test_expiring_count_windows_hold_no_readings_in_state(spark, small_dir):
    assert count_window_average_ttl(spark, small_dir).count() > 0
    runs = glob.glob(f"{shared_dir(spark)}/*/count_window_average_ttl-*/checkpoint")
    assert runs and not glob.glob(f"{shared_dir(spark)}/*/count_window_average_ttl-*/checkpoint/state")
