"""Progress of windows per minute of arrival: the same for any batches, also across a restart."""

from __future__ import annotations

import datetime as dt
import random

from eventide.streaming import progress
from eventide.streaming.in_order import behind_newest
from tests.test_in_order import LINES, T0, Feed


def _lines(n=300):
    draw = random.Random(5)
    rows = []
    for number in range(n):
        arrived = T0 + dt.timedelta(seconds=2 * number + draw.random())
        happened = int(arrived.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - draw.choice([0, 500, 4_000, 30_000])
        rows.append((number, 1, arrived, f"{draw.choice('aab')},{happened}" if number % 50 else "rejected"))
    return rows


def _expected(rows):
    top, open_windows, report = 0, set(), {}
    for _, _, arrived, raw in rows:
        if "," not in raw:
            continue
        key, event_ms = raw.split(",")[0], int(raw.split(",")[1])
        line = report.setdefault(arrived.replace(second=0, microsecond=0), [0, 0, 0, 0, 0])
        last = event_ms - event_ms % 3000 + 2999
        is_late = last <= top - 10_000
        if not is_late:
            open_windows.add((key, last))
        top = max(top, event_ms)
        closed = {window for window in open_windows if window[1] <= top - 10_000}
        open_windows -= closed
        line[:] = line[0] + 1, line[1] + is_late, top - 10_000, line[3] + len(closed), len(open_windows)
    return {minute: tuple(line) for minute, line in report.items()}


def test_the_report_grows_by_whole_minutes_and_goes_on_after_a_restart(spark, scratch_dir):
    rows = _lines()
    feed = Feed(spark, scratch_dir, LINES)
    run = lambda: feed.run([progress.MINUTE], behind_newest(progress.MINUTE, 0), progress.window_progress_step(scratch_dir))
    found = lambda: {row[0]: tuple(row[1:]) for row in progress.progress_report(spark, scratch_dir).collect()}
    feed.add(rows[:100])
    run()
    # The newest minute isn't over yet.
    complete = {minute: line for minute, line in _expected(rows).items() if minute < rows[99][2].replace(second=0, microsecond=0)}
    assert found() == complete
    feed.add(rows[100:220], rows[220:], [(1000, 1, T0 + dt.timedelta(hours=1), "rejected")])
    run()
    assert found() == _expected(rows)
    assert any(line[1] for line in found().values())
