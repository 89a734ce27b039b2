"""Partition layout changes keep every row and report where rows landed."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.layout import (
    gather,
    partition_by_key,
    partition_sizes,
    rebalance,
    replicate,
    rescale,
    save_partitioned_by_key,
    seeded_partition,
    with_partition_id,
)

VALUES = range(15)


def test_rebalance_deals_evenly(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "value int").coalesce(1)
    out = rebalance(df, 3)
    assert sorted(r.rows for r in partition_sizes(out).collect()) == [5, 5, 5]
    assert sorted(r.value for r in out.collect()) == list(VALUES)


def test_partition_by_key_keeps_a_hot_key_together(spark):
    rows = [("hot" if i % 3 else f"k{i}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, id long")
    placed = with_partition_id(partition_by_key(df, 8, "key"))
    per_key = placed.groupBy("key").agg(F.count_distinct("partition_id").alias("p")).collect()
    assert {r.p for r in per_key} == {1}
    assert placed.count() == 600


def test_a_table_saved_by_key_is_grouped_without_a_shuffle(spark, scratch_dir):
    rows = [("hot" if i % 3 == 0 else f"k{i}", i) for i in range(300)] + [(None, -1)]
    df = spark.createDataFrame(rows, "key string, value long")
    saved = save_partitioned_by_key(df, f"{scratch_dir}/by_key", 8, "key")
    assert sorted(saved.collect(), key=str) == sorted(df.collect(), key=str)
    counts = saved.groupBy("key").agg(F.sum("value").alias("total"))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.key: r.total for r in counts.collect()}["hot"] == sum(range(0, 300, 3))


def test_seeded_partition_is_reproducible_and_uniform(spark):
    df = spark.range(8000).withColumnRenamed("id", "seq")
    first = with_partition_id(seeded_partition(df, 8, "seq", 42))
    assert first.where(F.col("partition_id") != F.col("part_index")).count() == 0
    again = {r.seq: r.part_index for r in seeded_partition(df, 8, "seq", 42).collect()}
    assert again == {r.seq: r.part_index for r in first.collect()}
    sizes = [r["count"] for r in first.groupBy("part_index").count().collect()]
    assert len(sizes) == 8 and all(abs(s - 1000) < 5 * (8000 * (1 / 8) * (7 / 8)) ** 0.5 for s in sizes)


def test_rescale_gather_replicate(spark):
    df = spark.range(1000).repartition(10)
    assert rescale(df, 4).rdd.getNumPartitions() == 4
    assert rescale(df, 64).rdd.getNumPartitions() == 64
    assert rescale(df, 64).count() == 1000
    assert partition_sizes(gather(df)).count() == 1
    small = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    copies = with_partition_id(replicate(small, 4))
    assert copies.where(F.col("partition_id") != F.col("part_index")).count() == 0
    assert sorted((r.id, r.part_index) for r in copies.collect()) == [(i, p) for i in (1, 2) for p in range(4)]
