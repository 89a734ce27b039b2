"""Sessions: runs of a key's records without a long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(df: DataFrame, key: str, time_col: str, gap_minutes: int) -> DataFrame:
    """``key, session_start, session_end, records`` of every session of every key.

    A record that follows the one before it by at most ``gap_minutes`` belongs to the same
    session.  Records without a time are left out; those without a key share one.

    Records of one epoch-aligned slot as long as the gap are always in one session.  They
    are counted first, before any shuffle, so a key brings one row per slot to the step
    that needs all of a key together, however many records it has.
    """
    gap_us = gap_minutes * 60_000_000
    slot = F.expr(f"unix_micros(`{time_col}`) div {gap_us} - cast(unix_micros(`{time_col}`) < 0 as int)")
    slots = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(key, slot.alias("_slot"))
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("_records"))
    )
    in_order = Window.partitionBy(key).orderBy("_first")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    opened = slots.withColumn("_opens", F.coalesce(silence > gap_us, F.lit(True)).cast("int"))
    numbered = opened.withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_records").alias("records")
    ).drop("_session")
