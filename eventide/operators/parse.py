"""Parsers for ``key,epoch_ms`` event lines and text tokenisers, as table operators.

Three parser variants exist because the classic line jobs differ in how forgiving they
are; they are kept apart on purpose:

* ``normalized``: trim U+0000-U+0020, lower-case, split on ','; at least two fields,
  extra fields ignored.
* ``filtered``: trim, keep case; lines without exactly two fields (and null lines) are
  dropped silently; only a bad number is rejected.
* ``raw``: no trimming or case change; at least two fields, extra fields ignored.

In every variant the second field must be an optional sign and ASCII digits within the
signed 64-bit range.  Every line gets a ``parse_status``: ``ok``, ``dropped`` or a
rejection reason (``null_line``, ``too_few_fields``, ``bad_number``).  Rejected lines
belong in a quarantine table; accepted lines carry ``key``, ``event_ms`` and ``event_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import comma_fields, java_trim, parse_long_strict, word_tokens
from eventide.functions.timefmt import millis_to_timestamp
from eventide.operators.layout import spread
from eventide.session import write_table

MODES = ("normalized", "filtered", "raw")
REJECT_REASONS = ("null_line", "too_few_fields", "bad_number")


def _prepared_line(line: Column, mode: str) -> Column:
    if mode == "normalized":
        return F.lower(java_trim(line))
    if mode == "filtered":
        return java_trim(line)
    if mode == "raw":
        return line
    raise ValueError(f"unknown parse mode {mode!r}; expected one of {MODES}")


def classify_event_lines(df: DataFrame, mode: str = "normalized", line_col: str = "raw") -> DataFrame:
    """Add ``key``, ``event_ms``, ``event_ts`` and ``parse_status`` to every line."""
    line, n_fields, number = F.col(line_col), F.size("_fields"), F.col("_number")
    if mode == "filtered":
        status = (
            F.when(line.isNull() | (n_fields != 2), F.lit("dropped"))
            .when(number.isNull(), F.lit("bad_number"))
            .otherwise(F.lit("ok"))
        )
    else:
        status = (
            F.when(line.isNull(), F.lit("null_line"))
            .when(n_fields < 2, F.lit("too_few_fields"))
            .when(number.isNull(), F.lit("bad_number"))
            .otherwise(F.lit("ok"))
        )
    # Each step is a column of its own, so that Spark does it once and not wherever it is used.
    return (
        df.withColumn("_line", _prepared_line(line, mode))
        .withColumn("_fields", comma_fields(F.col("_line")))
        .withColumn("_second", F.get(F.col("_fields"), 1))
        .withColumn("_number", parse_long_strict(F.col("_second")))
        .withColumn("parse_status", status)
        .withColumn("key", F.get(F.col("_fields"), 0))
        .withColumn("event_ms", number)
        .withColumn("event_ts", millis_to_timestamp(number))
        .drop("_line", "_fields", "_second", "_number")
    )


def accepted(classified: DataFrame, line_col: str = "raw") -> DataFrame:
    """Accepted lines without the raw text and status."""
    return classified.where(F.col("parse_status") == "ok").drop(line_col, "parse_status")


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason, as kept in a quarantine table."""
    return (
        classified.where(F.col("parse_status").isin(*REJECT_REASONS))
        .withColumnRenamed("parse_status", "reason")
        .drop("key", "event_ms", "event_ts")
    )


def parse_event_lines(df: DataFrame, mode: str = "normalized", line_col: str = "raw") -> tuple[DataFrame, DataFrame]:
    """Split event lines into (accepted records, rejected lines for quarantine)."""
    classified = classify_event_lines(df, mode, line_col)
    return accepted(classified, line_col), rejected(classified)


def parse_event_lines_once(lines: DataFrame, folder: str, mode: str = "normalized") -> tuple[DataFrame, DataFrame]:
    """Like :func:`parse_event_lines`, for results that are read several times or filtered.

    Every line (with a ``line_id``) is parsed once, on all cores, and the outcome is kept in
    ``folder``.  Otherwise Spark copies the parse into each filter and repeats it in every pass.
    """
    classified = classify_event_lines(spread(lines, "line_id"), mode)
    only_rejected = F.when(F.col("parse_status") != "ok", F.col("raw"))
    written = write_table(classified.withColumn("raw", only_rejected), folder)
    return accepted(written), rejected(written)


def tokenize_words(df: DataFrame, line_col: str = "line", with_position: bool = False) -> DataFrame:
    """One row per word of ``line_col`` (trimmed, lower-cased, split on ASCII white space).

    The line column is replaced by ``word`` (and ``pos``, the 0-based place in the line,
    when ``with_position``).  Null lines give no rows; blank lines give one empty word.
    """
    others = [c for c in df.columns if c != line_col]
    tokens = word_tokens(F.col(line_col))
    if with_position:
        return df.select(*others, F.posexplode(tokens).alias("pos", "word"))
    return df.select(*others, F.explode(tokens).alias("word"))


def tokenize_delimited(df: DataFrame, line_col: str = "raw") -> DataFrame:
    """One row per comma-separated field, untrimmed and case kept, with its 0-based ``pos``."""
    others = [c for c in df.columns if c != line_col]
    return df.select(*others, F.posexplode(comma_fields(F.col(line_col))).alias("pos", "field"))


def normalize_text(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-case ``line_col`` in place; one row out per row in, nulls kept."""
    return df.withColumn(line_col, F.lower(F.col(line_col)))
