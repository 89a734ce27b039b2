"""What the document operators share: input rows and text expressions."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import new_run_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"


def wrapped(
    docs: DataFrame, carry: Sequence[str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``document, doc_id, text``: the columns to carry along as one struct, and the inputs.

    Inside the struct, a carried column can have any name without clashing with the
    columns that an operator adds.  ``carry`` defaults to all columns.  A null text is
    an empty text.
    """
    names = list(docs.columns if carry is None else carry)
    fields = [docs[f"`{name}`"].alias(name) for name in names]
    return docs.select(
        F.struct(*fields).alias("document"),
        docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


#: Size of the filter that tells which rows can have a match in :func:`join_few`.
ROW_SLOTS = 1 << 20


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, the same whenever it is read, and its name.

    Rows of Parquet files are told apart by file and place.  Other tables are written first.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        return docs.withColumn(key, place), key
    except AnalysisException:
        written = write_table(docs, new_run_dir(docs.sparkSession, "documents"))
        return written.withColumn(key, place), key


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str) -> DataFrame:
    """Left or left anti join with a table that matches few rows: all others stay where they are.

    A filter of fixed size, which is broadcast, tells which rows can have a match.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(ROW_SLOTS))
    slots = F.broadcast(few.select(slot.alias("_slot")).distinct())
    placed = rows.withColumn("_slot", slot)
    some = placed.join(slots, "_slot", "left_semi").join(few, key, how)
    return placed.join(slots, "_slot", "left_anti").unionByName(some, allowMissingColumns=True).drop("_slot")


def kept_rows(docs: DataFrame, mark: Callable[[DataFrame, Sequence[str]], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``mark(docs, carry)`` keeps (``document``, ``kept``), unchanged.

    Only the places of rejected rows are written, not the documents.
    """
    keyed, key = with_row_key(docs)
    dropped = mark(keyed, [key]).where("not kept").select(F.col(f"document.{key}").alias(key))
    dropped = write_table(dropped, new_run_dir(docs.sparkSession, "dropped-documents"))
    rows = keyed.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"), key)
    return join_few(rows, dropped, key, "left_anti").select("document.*")


#: A group with at least one in so many of all rows counts as hot; there are at most so many.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size_col: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with their ``groups`` (one row per ``key``), safe for hot keys.

    The rows of a hot group meet it by broadcast in whatever task they are; at most
    ``HOT_SHARE`` groups can be that large.  All other groups are joined by a shuffle.
    """
    is_hot = F.col(size_col) * HOT_SHARE >= n_rows
    hot = groups.where(is_hot)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~is_hot), key)
    return rows.join(F.broadcast(hot), key).unionByName(others)
