"""Running aggregates along an order, per key or over the whole table, without skew.

A running total per key, a count-based window or a watermark that follows the largest
event time seen so far are all prefix scans: each row needs an aggregate of every
earlier row of its key (or of the whole input).  The textbook Spark form,
``Window.partitionBy(key).orderBy(...)``, sends all rows of a key to one task, and the
global form ``Window.orderBy(...)`` sends the whole table to one task.  A key holding a
third of the rows would then be a third of the job in one task.

This module runs the scan in two levels instead:

1. Spark range-partitions the rows by ``(key, order)``, so a hot key spans several ranges.
   The rows are saved with the number of their range, which every later step then shares.
2. Inside each range and key, window functions compute the running aggregates.
3. What earlier ranges hold of a key is added to them.  Only a key that spans a range
   border has such a carry, so there are fewer carries than ranges, and they are broadcast.

All steps are built-in functions, so no column changes on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir, write_table

SCAN_COLUMNS = ("scan_count", "scan_sum", "scan_max", "scan_prev_max")

_RANGE = "_scan_range"
_KEY = "_scan_key"


def default_ranges(df: DataFrame) -> int:
    """Number of ranges: the session's shuffle parallelism."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    partition_by: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add running aggregates of ``value`` along ``order_by``, restarting per ``partition_by``.

    Added columns (all bigint): ``scan_count`` rows so far including this one,
    ``scan_sum`` and ``scan_max`` of ``value`` so far including this one, and
    ``scan_prev_max`` the maximum over strictly earlier rows (null for the first row).

    ``value`` must be a non-null integer column and ``order_by`` non-null columns that
    (with the key) are unique, so that the order is total.  Rows with a null
    ``partition_by`` form one ordinary group of their own.
    """
    columns = df.columns
    keyed = df.withColumn(_KEY, F.col(partition_by) if partition_by else F.lit(0))
    placed = keyed.repartitionByRange(num_ranges or default_ranges(df), _KEY, *order_by)
    ranged = write_table(placed.withColumn(_RANGE, F.spark_partition_id()), new_run_dir(df.sparkSession, "ordered-scan"))

    amount = F.col(value).cast("bigint")
    per_range = ranged.groupBy(_RANGE, _KEY).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(amount).alias("total"), F.max(amount).alias("top")
    )
    earlier = Window.partitionBy(_KEY).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carries = per_range.select(
        F.col(_RANGE).alias("_carry_range"),
        F.col(_KEY).alias("_carry_key"),
        F.sum("cnt").over(earlier).alias("_carry_cnt"),
        F.sum("total").over(earlier).alias("_carry_total"),
        F.max("top").over(earlier).alias("_carry_top"),
    ).where("_carry_cnt is not null")

    so_far = Window.partitionBy(_RANGE, _KEY).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.select(
        "*",
        F.count(F.lit(1)).over(so_far).alias("_cnt"),
        F.sum(amount).over(so_far).alias("_total"),
        F.max(amount).over(so_far).alias("_top"),
        F.max(amount).over(before).alias("_top_before"),
    )
    same_group = (F.col(_RANGE) == F.col("_carry_range")) & F.col(_KEY).eqNullSafe(F.col("_carry_key"))
    none = F.lit(0).cast("bigint")
    return scanned.join(F.broadcast(carries), same_group, "left").select(
        *columns,
        (F.col("_cnt") + F.coalesce("_carry_cnt", none)).alias("scan_count"),
        (F.col("_total") + F.coalesce("_carry_total", none)).alias("scan_sum"),
        F.greatest("_top", "_carry_top").alias("scan_max"),
        F.greatest("_top_before", "_carry_top").alias("scan_prev_max"),
    )
