"""Where jobs write, and spreading inputs that arrive in few splits."""

from __future__ import annotations

from eventide.operators.layout import spread
from eventide.session import new_run_dir, shared_dir, write_table


def test_runs_write_below_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(base) and second.startswith(base)
    table = write_table(spark.range(5), f"{first}/t")
    assert sorted(r.id for r in table.collect()) == [0, 1, 2, 3, 4]


def test_spread_only_when_too_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    spread_out = spread(narrow, "id")
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide, "id") is wide
