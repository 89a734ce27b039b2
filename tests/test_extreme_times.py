"""Event times may be any signed 64-bit number: no job fails on them, and none loses a record."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans import events, lateness, streams

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extreme"))
    times = [LOWEST, 1_000, 99_000, HIGHEST, 98_000]
    lines = [(i, 1, T0 + dt.timedelta(seconds=i), f"k,{ms}") for i, ms in enumerate(times)]
    spark.createDataFrame(lines, "line_id long, channel_id long, arrival_ts timestamp, raw string").write.parquet(f"{folder}/event_lines.parquet")
    return folder


def test_every_record_is_judged(spark, tables):
    found = {row.line_id: (row.watermark_ms, row.is_late, row.window_start is None) for row in lateness.late_records(spark, tables).collect()}
    assert found == {
        0: (-10_000, True, True), 1: (-10_000, False, False), 2: (-9_000, False, False), 3: (89_000, False, True),
        4: (HIGHEST - 10_000, True, False),
    }
    report = lateness.late_data_report(spark, tables).first()
    assert (report.records, report.late_records) == (5, 2)
    assert {row.closed_for_ms for row in lateness.late_side_output(spark, tables).collect()} == {
        -10_000 - (LOWEST - LOWEST % 3_000 + 2_999), HIGHEST - 10_000 - 98_999
    }


def test_differences_stay_within_64_bits(spark, tables):
    audit = {row.line_id: row.behind_ms for row in lateness.watermark_audit(spark, tables).collect()}
    assert audit == {0: HIGHEST, 1: 0, 2: 0, 3: 0, 4: HIGHEST - 98_000}
    delays = events.arrival_delay_quantiles(spark, tables).first()
    assert delays.records == 5 and delays.max_delay_ms == HIGHEST and delays.min_delay_ms < -9 * 10**18
    assert {row.late_records for row in lateness.watermark_delay_tradeoff(spark, tables).collect()} == {2}
    assert events.future_event_quarantine(spark, tables).count() == 1


def test_every_record_is_in_two_sliding_windows_or_one_listing(spark, tables):
    counts = events.ordered_arrival_count(spark, tables).collect()
    assert sum(row.cnt for row in counts) == 10
    assert sum(row.window_start is None for row in counts) == 4
    listed = sorted((row.n_records, row.listing) for row in lateness.tumbling_window_listing(spark, tables).collect())
    assert len(listed) == 3
    assert sorted((row.n_records, row.listing) for row in streams.tumbling_window_listing_stream(spark, tables).collect()) == listed
