"""The parallel ordered scan against a brute-force running aggregate."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators.scan import ordered_scan


def _brute_force(rows, keyed: bool):
    # None is a key like any other: its rows form one group.
    state = {}
    out = {}
    for key, order, value in sorted(rows, key=lambda r: ((repr(r[0]) if keyed else 0), r[1])):
        k = key if keyed else 0
        count, total, top = state.get(k, (0, 0, None))
        prev_top = top
        count, total = count + 1, total + value
        top = value if top is None else max(top, value)
        state[k] = (count, total, top)
        out[order] = (count, total, top, prev_top)
    return out


def _check(spark, rows, keyed, ranges):
    df = spark.createDataFrame(rows, "key long, ord long, value long")
    scanned = ordered_scan(df, ["ord"], "value", partition_by="key" if keyed else None, num_ranges=ranges)
    got = {r.ord: (r.scan_count, r.scan_sum, r.scan_max, r.scan_prev_max) for r in scanned.collect()}
    assert got == _brute_force(rows, keyed)


def test_hot_key_spans_many_ranges(spark):
    rng = random.Random(3)
    rows = [(7 if i % 3 else rng.randrange(50), i * 7 + 1, rng.randrange(-1000, 1000)) for i in range(3000)]
    _check(spark, rows, keyed=True, ranges=16)


def test_global_scan_with_large_values(spark):
    rng = random.Random(5)
    rows = [(0, rng.randrange(10**9), rng.randrange(-(10**15), 10**15)) for _ in range(2000)]
    rows = list({r[1]: r for r in rows}.values())
    _check(spark, rows, keyed=False, ranges=7)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(-50, 50)), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_any_cut_into_ranges_gives_the_same_scan(spark, items, ranges):
    rows = [(key, i, value) for i, (key, value) in enumerate(items)]
    _check(spark, rows, keyed=True, ranges=ranges)


def test_carried_columns_stay_exact(spark):
    rows = [(1, 1, 5, 9007199254740993, dt.datetime(3000, 1, 1)), (1, 2, 6, None, None)]
    df = spark.createDataFrame(rows, "key long, ord long, value long, big long, at timestamp_ntz")
    scanned = ordered_scan(df, ["ord"], "value", partition_by="key", num_ranges=2).orderBy("ord")
    assert [(r.big, r["at"], r.scan_sum) for r in scanned.collect()] == [
        (9007199254740993, dt.datetime(3000, 1, 1), 5), (None, None, 11)
    ]


def test_null_keys_form_one_group(spark):
    rows = [(None if i % 4 == 0 else i % 3, i, i * 10 - 500) for i in range(400)]
    _check(spark, rows, keyed=True, ranges=5)
