"""Keyed state in table form: count windows, running folds, keyed maps, distinct, dedupe.

Each operator computes what a per-key stateful stream operator would have emitted after
seeing the whole input, as one declarative job.  Order-dependent operators take an
explicit ordering column that is unique per key (a table has no arrival order of its
own) and run on :func:`eventide.operators.scan.ordered_scan`, so a hot key is split over
many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ordered_scan


def _non_null_in_order(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    return ordered_scan(
        df.where(F.col(value).isNotNull()).select(key, order, value), [order], value, partition_by=key
    )


def count_windows(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "reading",
    size: int = 3,
    keep_values: bool = False,
) -> DataFrame:
    """Mean of every ``size`` consecutive non-null values of a key, in ``order``.

    Groups never overlap and an incomplete last group is not emitted.  Returns ``key``,
    ``group_index`` (0 for the key's first group), optionally ``readings`` (the group's
    values in order) and ``avg``.
    """
    numbered = _non_null_in_order(df, key, order, value).withColumn(
        "group_index", F.expr(f"(scan_count - 1) div {int(size)}")
    )
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total")]
    if keep_values:
        aggs.append(F.array_sort(F.collect_list(F.struct(order, value))).alias("_items"))
    groups = numbered.groupBy(key, "group_index").agg(*aggs).where(F.col("_n") == size)
    cols = [key, "group_index"]
    if keep_values:
        cols.append(F.transform("_items", lambda item: item[value]).alias("readings"))
    cols.append((F.col("_total").cast("double") / F.lit(float(size))).alias("avg"))
    return groups.select(*cols)


def expiring_groups(
    df: DataFrame,
    ttl_ms: int,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "reading",
    time_col: str = "arrival_ts",
    size: int = 3,
) -> DataFrame:
    """Groups of up to ``size`` non-null values of a key, where a long silence ends the open group.

    A value more than ``ttl_ms`` after the one before it starts a new group.  Returns ``key``,
    ``n`` values, their ``total``, ``last_<order>`` and ``last_time`` (in microseconds) of the
    last one, and ``items`` with all of them.
    """
    values = df.where(F.col(value).isNotNull()).select(key, order, value, F.unix_micros(time_col).alias("_time"))
    placed = ordered_scan(values, [order], value, partition_by=key).select(*values.columns, F.col("scan_count").alias("_place"))
    # Joined by key and place, the value before each one is found without gathering a key.
    before = placed.select(F.col(key).alias("_key"), (F.col("_place") + 1).alias("_next"), F.col("_time").alias("_last_time"))
    follows = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_place") == F.col("_next"))
    is_late = F.col("_time") - F.col("_last_time") > ttl_ms * 1000
    started = placed.join(before, follows, "left").select(
        *values.columns, "_place", F.when(is_late, F.col("_place")).otherwise(1).alias("_start")
    )
    numbered = ordered_scan(started, [order], "_start", partition_by=key)
    return (
        numbered.groupBy(key, F.col("scan_max").alias("_run"), F.expr(f"(_place - scan_max) div {int(size)}").alias("_group"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(value).alias("total"),
            F.max(order).alias(f"last_{order}"),
            F.max_by("_time", order).alias("last_time"),
            F.array_sort(F.collect_list(F.struct(order, value, "_time"))).alias("items"),
        )
        .drop("_run", "_group")
    )


def count_windows_with_expiry(
    df: DataFrame,
    ttl_ms: int,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "reading",
    time_col: str = "arrival_ts",
    size: int = 3,
) -> DataFrame:
    """``key``, ``last_<order>`` and ``avg`` of the full groups of :func:`expiring_groups`."""
    groups = expiring_groups(df, ttl_ms, key, order, value, time_col, size).where(F.col("n") == size)
    return groups.select(key, f"last_{order}", (F.col("total").cast("double") / F.lit(float(size))).alias("avg"))


def running_reduce(
    df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "reading"
) -> DataFrame:
    """Running sum of each key's non-null values in ``order``: one row per value."""
    return _non_null_in_order(df, key, order, value).select(
        order, key, value, F.col("scan_sum").alias("running_total")
    )


def running_aggregate(
    df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "reading"
) -> DataFrame:
    """Running count and mean of each key's non-null values in ``order``."""
    return _non_null_in_order(df, key, order, value).select(
        order,
        key,
        F.col("scan_count").alias("running_count"),
        (F.col("scan_sum") / F.col("scan_count")).alias("running_mean"),
    )


def normalized_label(col: str):
    """Label compared without surrounding blanks and case."""
    return F.lower(F.trim(F.col(col)))


def keyed_map(df: DataFrame, key: str, sub_key: str, id_col: str, map_name: str, total_name: str) -> DataFrame:
    """Per key, a map from sub-key to the number of distinct ids, plus their total.

    Copies (same id) count once.  Distinct ids are found with a shuffle on the id, which
    is balanced whatever the key skew; the per-key aggregation then combines map-side.
    The map's entries are sorted by sub-key.
    """
    distinct = df.select(key, sub_key, id_col).distinct()
    per_sub = distinct.groupBy(key, sub_key).agg(F.count(F.lit(1)).alias("_n"))
    return per_sub.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(sub_key, "_n")))).alias(map_name),
        F.sum("_n").alias(total_name),
    )


def first_seen(df: DataFrame, keys: Sequence[str], ts_col: str, name: str) -> DataFrame:
    """One row per distinct ``keys`` with the earliest ``ts_col``."""
    return df.groupBy(*keys).agg(F.min(ts_col).alias(name))
