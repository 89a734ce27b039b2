"""Event time over several channels against a plain pass over all records in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventide.plans import common, streams
from eventide.sources.tables import read_table

LINES = "line_id long, channel_id long, arrival_ts timestamp, raw string"
T0 = dt.datetime(1970, 1, 2)
DAY = 86_400_000


def counted_plainly(records: list[tuple]) -> dict:
    """``records``: arrival in microseconds, line_id, channel, key, event time in milliseconds."""
    heard: dict = {}
    combined, counts = -10_000, {}
    for arrived, _, channel, key, event in sorted(records):
        active = [max(top, 0) - 10_000 for last, top in heard.values() if arrived - last <= 60_000_000]
        combined = max([combined, *([min(active)] if active else [])])
        start = event - event % 3_000
        found = counts.setdefault((key, start), [0, 0])
        found[start + 2_999 <= combined] += 1
        last, top = heard.get(channel, (arrived, event))
        heard[channel] = max(last, arrived), max(top, event)
    return {window: tuple(found) for window, found in counts.items()}


def _found(rows) -> dict:
    epoch = dt.datetime(1970, 1, 1)
    return {(row.key, (row.window_start - epoch) // dt.timedelta(milliseconds=1)): (row.cnt, row.late_cnt) for row in rows}


@pytest.mark.parametrize("files", [1, 4])
def test_a_silent_channel_stops_holding_back_event_time(spark, scratch_dir, monkeypatch, files):
    monkeypatch.setattr(common, "FILES_PER_TRIGGER", 1)
    draw = random.Random(11)
    records = []
    for number in range(600):
        second = number * 2
        # Channel 3 is slow, and silent in the middle; channel 9 speaks once.
        channel = 9 if number == 100 else draw.choice([1, 2] if 200 < number < 400 else [1, 2, 3])
        event = DAY + 1000 * second - draw.choice([0, 500, 4_000, 12_000, 30_000]) - (40_000 if channel == 3 else 0)
        records.append((DAY * 1000 + 1_000_000 * (second // 4 * 4), number, channel, draw.choice("ab"), event))
    lines = [(i, channel, T0 + dt.timedelta(microseconds=at - DAY * 1000), f" {key.upper()},{event}") for at, i, channel, key, event in records]
    lines += [(9_000, 1, T0, "bad"), (9_001, 1, T0, f"a,{2**62}")]
    size = -(-len(lines) // files)
    for start in range(0, len(lines), size):
        part = spark.createDataFrame(lines[start : start + size], LINES).coalesce(1)
        part.write.mode("append").parquet(f"{scratch_dir}/event_lines.parquet")
    expected = counted_plainly(records)
    assert 0 < sum(late for _, late in expected.values()) < 300
    assert _found(streams.merged_channels_window_count(spark, scratch_dir).collect()) == expected


def test_equals_a_plain_pass_over_the_small_table(spark, small_dir):
    from pyspark.sql import functions as F

    from eventide.operators.parse import parse_event_lines

    records, _ = parse_event_lines(read_table(spark, small_dir, "event_lines"), "normalized")
    rows = records.where("event_ts is not null").select(F.unix_micros("arrival_ts"), "line_id", "channel_id", "key", "event_ms")
    in_years = [row for row in map(tuple, rows.collect()) if -62_135_596_800_000 <= row[4] < 253_402_300_800_000]
    assert _found(streams.merged_channels_window_count(spark, small_dir).collect()) == counted_plainly(in_years)
