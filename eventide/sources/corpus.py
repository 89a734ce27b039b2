"""Seeded excerpts of corpus documents, a replayable text source.

Each document gives ``draws`` excerpts.  A draw's byte offset is uniform in
``0 .. max_offset - 1`` and depends only on the document id, the draw number and the
seed (a 64-bit hash), so reruns and task retries give the same rows.  The excerpt is up
to ``max_bytes`` bytes of the body's UTF-8 encoding from that offset; a multi-byte
character cut at either end becomes U+FFFD.  An offset at or past the end of the body
gives no excerpt.  Everything runs as built-in expressions, row by row, so it works on
a table and on a stream alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Excerpt parameters of the classic corpus source: offsets below 10,000 and at most
# 10,000 bytes per excerpt.
MAX_OFFSET = 10_000
MAX_BYTES = 10_000


def corpus_excerpts(
    docs: DataFrame,
    draws: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "body",
    max_offset: int = MAX_OFFSET,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """``doc_id, draw, byte_offset, excerpt`` for every draw that lands inside its body."""
    drawn = docs.select(
        F.col(id_col).alias("doc_id"),
        F.encode(F.col(text_col), "UTF-8").alias("_bytes"),
        F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"),
    )
    offset = F.pmod(F.xxhash64(F.col("doc_id"), F.col("draw"), F.lit(seed)), F.lit(max_offset)).cast("int")
    return (
        drawn.withColumn("byte_offset", offset)
        .where(F.octet_length("_bytes") > F.col("byte_offset"))
        .select(
            "doc_id",
            F.col("draw").cast("int").alias("draw"),
            "byte_offset",
            F.make_valid_utf8(
                F.expr(f"substring(_bytes, byte_offset + 1, {int(max_bytes)})").cast("string")
            ).alias("excerpt"),
        )
    )


def excerpt_arrivals(excerpts: DataFrame, draws: int, start_ms: int, every_ms: int = 500) -> DataFrame:
    """Give excerpts a replayed emission time: one every ``every_ms`` in (doc, draw) order.

    The time is computed from ``doc_id`` and ``draw`` alone, so no global numbering (and
    no single-task ordering) is needed.
    """
    slot = F.col("doc_id") * F.lit(draws) + F.col("draw")
    return excerpts.withColumn("arrival_ts", F.timestamp_millis(F.lit(start_ms) + slot * F.lit(every_ms)))
