"""Exact duplicates among documents, found with two passes over a Bloom filter.

Most documents of a corpus are unique, so sending all of them through a shuffle to find
the few copies is wasteful.  The first pass sets three bits per text hash in a Bloom
filter and keeps the bits that more than one document set.  The second pass tests every
document against those bits: only documents whose three bits were all set twice can have
a copy.  They are grouped by hash; all others pass straight through, without a shuffle.

The filter has a fixed size (``filter_words`` words of 64 bits), so what is broadcast
doesn't grow with the corpus.  A fuller filter lets more unique documents into the
shuffle and never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.documents import join_groups, lower_ascii, wrapped
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

FILTER_WORDS = 1 << 20


def _repeated_bits(hashed: DataFrame) -> DataFrame:
    """``filter_word, repeated``: the bits of the filter that two or more documents set."""
    bits = F.array_distinct(F.array(*[F.expr(f"shiftright(bits_from, {6 * i}) & 63") for i in range(3)]))
    return (
        hashed.select("filter_word", F.explode(bits).alias("bit"))
        .groupBy("filter_word", "bit")
        .agg(F.count(F.lit(1)).alias("setters"))
        .where("setters > 1")
        .groupBy("filter_word")
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("repeated"))
    )


def mark_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] | None = None, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty
    one.  Of a group, the row with the largest ``doc_id`` is kept (a null id is the
    smallest).  Rows that share text and id are copies too, and one of them is kept.

    Returns ``document`` (struct of the ``carry`` columns, by default all), ``doc_id``,
    ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact-dedup")
    rows = wrapped(docs, carry).select(
        "document", "doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    )
    hashed = write_table(rows.withColumn("row_id", F.monotonically_increasing_id()), f"{folder}/hashed")
    hashed = hashed.withColumn("filter_word", F.pmod(F.xxhash64("text_sha256"), F.lit(filter_words)))
    hashed = hashed.withColumn("bits_from", F.xxhash64("text_sha256", F.lit(1)))

    own_bits = F.expr(
        " | ".join(f"shiftleft(1L, cast(shiftright(bits_from, {6 * i}) & 63 as int))" for i in range(3))
    )
    tested = hashed.join(F.broadcast(_repeated_bits(hashed)), "filter_word", "left").withColumn(
        "maybe_repeated", F.coalesce(F.col("repeated").bitwiseAND(own_bits) == own_bits, F.lit(False))
    )
    columns = ["document", "doc_id", "text_sha256", "row_id"]
    repeated = tested.where("maybe_repeated").select(columns)
    single = tested.where("not maybe_repeated").select(
        *columns[:3], F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )

    groups = write_table(
        repeated.groupBy("text_sha256").agg(
            F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        ),
        f"{folder}/groups",
    )
    grouped = join_groups(repeated, groups, "text_sha256", "group_size", hashed.count())
    return single.unionByName(
        grouped.select(
            *columns[:3],
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        )
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, the number of copies and the text's hash."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""
