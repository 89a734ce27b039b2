"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from eventide.__main__ import main
from eventide.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_run_writes_the_result(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/result"
    assert main(["run", "count_window_average", "--data", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["sensor_id", "group_index", "avg"]
    assert written.count() == JOBS["count_window_average"](spark, small_dir).count()
