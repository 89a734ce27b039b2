"""A keyed table rewrites only the buckets of changed keys, and replays change nothing."""

from __future__ import annotations

import os

from eventide.streaming.keyed_table import KeyedTable

SCHEMA = "id long, name string"


def _files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names}


def _rows(table, **options):
    return sorted(map(tuple, table.rows(**options).collect()), key=str)


def test_only_buckets_of_changed_keys_are_written(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=16)
    table.merge(spark.createDataFrame([(i, "old") for i in range(500)], SCHEMA), 0)
    table.merge(spark.createDataFrame([(7, "new"), (1000, "new"), (None, "nobody")], SCHEMA), 1)
    rewritten = [name for name in os.listdir(f"{scratch_dir}/t/batch=1") if name.startswith("_bucket=")]
    assert 1 <= len(rewritten) <= 3
    expected = [(i, "old") for i in range(500) if i != 7] + [(7, "new"), (1000, "new"), (None, "nobody")]
    assert _rows(table) == sorted(expected, key=str)
    assert _rows(table, below=1) == sorted([(i, "old") for i in range(500)], key=str)


def test_a_replayed_batch_changes_nothing(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=4)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    table.merge(rows, 0)
    before = _files(f"{scratch_dir}/t")
    table.merge(rows, 0)
    assert _files(f"{scratch_dir}/t") == before


def test_an_unfinished_batch_is_invisible_and_starts_again(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=4)
    table.merge(spark.createDataFrame([(1, "a")], SCHEMA), 0)
    # As a crash leaves it: rows of batch 1 are there, but no list of buckets.
    spark.createDataFrame([(1, "half", 0)], f"{SCHEMA}, _bucket int").write.partitionBy("_bucket").parquet(f"{scratch_dir}/t/batch=1")
    assert _rows(table) == [(1, "a")]
    table.merge(spark.createDataFrame([(1, "whole"), (None, "x")], SCHEMA), 1)
    assert _rows(table) == [(1, "whole"), (None, "x")]


def test_rows_of_keys_and_empty_batches(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"])
    nothing = spark.createDataFrame([], SCHEMA)
    assert _rows(table) == []
    table.merge(nothing, 0)
    table.merge(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA), 1)
    table.merge(nothing, 2)
    wanted = spark.createDataFrame([(2,), (2,), (None,), (9,)], "id long")
    assert sorted(map(tuple, table.rows_of(wanted).collect()), key=str) == [(2, "b"), (None, "c")]
