"""Partition layout changes: rebalance, key partitioning, seeded shuffle, rescale,
gather and replicate, plus a profile of where rows landed.

Which row lands in which partition is never part of a result; results report
invariants (rows kept, partitions per key, rows per partition).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Deal rows round-robin over ``n`` partitions, whatever their keys.

    Spark sorts each input partition before dealing, so a retried task sends every
    row to the same place.
    """
    return df.repartition(n)


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition on ``keys``: equal keys share one partition (a hot key too)."""
    return df.repartition(n, *keys)


def save_partitioned_by_key(df: DataFrame, path: str, n: int, *keys: str) -> DataFrame:
    """Save ``df`` below ``path`` in ``n`` hash buckets and return it as a table of the catalog.

    The table keeps its layout: jobs that later group or join it by ``keys`` move no row.
    """
    name = f"by_key_{uuid.uuid4().hex}"
    df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def seeded_partition(df: DataFrame, n: int, id_col: str, seed: int) -> DataFrame:
    """Place each row in a partition drawn uniformly from its id and the seed.

    The draw is a hash, so retries and reruns place every row the same way; adds
    ``part_index`` and puts the row in exactly that partition.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(n)).cast("int")
    return df.withColumn("part_index", draw).repartitionById(n, "part_index")


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Change the number of partitions: merge neighbours to shrink, shuffle to grow."""
    current = df.rdd.getNumPartitions()
    return df.coalesce(n) if n <= current else df.repartition(n)


def gather(df: DataFrame) -> DataFrame:
    """All rows in one partition.  Use only on small results, such as before one file."""
    return df.repartition(1)


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Copy every row to each of ``n`` partitions, tagged with ``part_index``."""
    copies = df.withColumn("part_index", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, "part_index")


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread an input that arrives in fewer partitions than the cluster has cores.

    Large inputs arrive in many file splits and are returned unchanged (no shuffle).  A
    few big unsplittable files would otherwise put a CPU-heavy step (tokenising,
    parsing) on a handful of tasks; hashing on a unique id spreads them without the
    sort that a round-robin repartition needs for retry safety.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Add the id of the partition holding each row."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_id, rows``."""
    return with_partition_id(df).groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))
