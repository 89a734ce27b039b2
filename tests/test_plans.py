"""Plan checks: built-in jobs stay inside the JVM, ordered jobs split
the rows of a window by range, and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from eventide.plans import calls, events, lateness, readings, words


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _nodes(plan: str, name: str) -> list[str]:
    """The detail sections of every physical node called ``name``."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [s for s in sections if re.match(rf"\(\d+\) {name}\b", s)]


@pytest.mark.parametrize(
    "job",
    [words.sliding_word_count, words.documents_sliding_word_count, events.event_time_count,
     events.window_contents, calls.error_rate_per_service, readings.window_sum_job],
)
def test_built_in_jobs_have_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize(
    "job",
    [readings.count_window_average, readings.running_reduce_job, lateness.watermark_audit, lateness.late_records,
     lateness.window_disorder],
)
def test_ordered_jobs_window_raw_rows_by_range_only(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for window in _nodes(plan, "Window"):
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", window).group(1)
        # A window over raw records must be partitioned by range, never by key alone.
        if re.search(r"\b(seq|arrival_ts|line_id|reading|event_ms)#", inputs):
            assert "windowspecdefinition(_scan_range#" in window, window
    assert "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(calls.errors_per_minute(spark, small_dir))
    scan = _nodes(plan, "Scan parquet")[0]
    assert "GreaterThanOrEqual(status,500)" in scan and "IsNotNull(event_ts)" in scan
    assert re.search(r"ReadSchema: struct<log_id:bigint,event_ts:timestamp,status:int>", scan)
