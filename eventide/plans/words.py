"""Word jobs over text lines: tokenising, normalising and word counts in windows.

Processing time is the recorded ``arrival_ts`` of a line, so a replayed table gives the
same windows as the live stream did.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import WORD_SEPARATORS, java_trim
from eventide.operators.layout import spread
from eventide.operators.parse import normalize_text, tokenize_delimited, tokenize_words
from eventide.operators.scan import default_ranges
from eventide.operators.windows import window_count, with_hms_bounds
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

# Expected-result SQL (DuckDB).  Tokens: trim U+0000-U+0020, lower-case, split on ASCII blanks.
_TOKENS_SQL = r"""tokens AS (
  SELECT line_id, arrival_ts, t.pos - 1 AS pos, t.word
  FROM text_lines,
       LATERAL (SELECT unnest(w) AS word, generate_subscripts(w, 1) AS pos
                FROM (SELECT regexp_split_to_array(
                        lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                        '[ \t\n\x0B\f\r]+') AS w)) t
  WHERE line IS NOT NULL)"""

TOKENIZE_WORDS_SQL = f"""WITH {_TOKENS_SQL}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM tokens"""

WORD_TOTALS_SQL = f"""WITH {_TOKENS_SQL}
SELECT word, count(*) AS cnt FROM tokens GROUP BY word"""

SLIDING_WORD_COUNT_SQL = f"""WITH {_TOKENS_SQL},
ms AS (SELECT epoch_us(arrival_ts) // 1000 AS ms, word FROM tokens),
w AS (SELECT (ms - (ms % 5000 + 5000) % 5000) - i * 5000 AS s, word
      FROM ms, range(2) r(i))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       word, count(*) AS cnt
FROM w GROUP BY s, word"""

WORD_COUNT_WITH_BOUNDS_SQL = f"""WITH {_TOKENS_SQL},
ms AS (SELECT epoch_us(arrival_ts) // 1000 AS ms, word FROM tokens),
w AS (SELECT (ms - (ms % 5000 + 5000) % 5000) - i * 5000 AS s, word
      FROM ms, range(2) r(i))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       word, count(*) AS cnt,
       strftime(make_timestamp(s * 1000), '%H:%M:%S') AS start_hms,
       strftime(make_timestamp((s + 10000) * 1000), '%H:%M:%S') AS end_hms
FROM w GROUP BY s, word"""

TUMBLING_PROCESSING_WINDOW_SQL = f"""WITH {_TOKENS_SQL},
ms AS (SELECT epoch_us(arrival_ts) // 1000 AS ms, word FROM tokens),
w AS (SELECT ms - (ms % 5000 + 5000) % 5000 AS s, word FROM ms)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       word, count(*) AS cnt
FROM w GROUP BY s, word"""

NORMALIZE_TEXT_SQL = "SELECT line_id, lower(line) AS line FROM text_lines"

TOKENIZE_DELIMITED_SQL = r"""WITH f AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(raw, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(raw, ',+$', ''), ',') END AS fields
  FROM event_lines WHERE raw IS NOT NULL)
SELECT line_id, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS pos, unnest(fields) AS field
FROM f"""

DOCUMENTS_SLIDING_WORD_COUNT_SQL = r"""WITH tokens AS (
  SELECT 1704067200000 + doc_id * 500 AS ms,
         unnest(regexp_split_to_array(
           lower(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           '[ \t\n\x0B\f\r]+')) AS word
  FROM documents WHERE text IS NOT NULL),
w AS (SELECT (ms - (ms % 5000 + 5000) % 5000) - i * 5000 AS s, word FROM tokens, range(2) r(i))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       word, count(*) AS cnt
FROM w GROUP BY s, word"""

# Stand-in arrival cadence for replayed documents: from 2024-01-01 00:00:00 UTC (epoch
# milliseconds), one document every 500 ms in doc_id order.
DOCUMENT_CADENCE_START_MS = 1_704_067_200_000
DOCUMENT_CADENCE_MS = 500


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines, spread over the cluster's cores when they arrive in few splits."""
    return spread(read_table(spark, data_dir, "text_lines"), "line_id")


def sliding_word_counts(
    lines: DataFrame, time_col: str = "arrival_ts", line_col: str = "line", size: str = "10 seconds",
    slide: str | None = "5 seconds",
) -> DataFrame:
    """Word counts per window: ``window_start, window_end, word, cnt``.

    Lines are tokenised before windowing, so each line is split once and only the short
    word rows are copied into their windows.
    """
    words = tokenize_words(lines.select(time_col, line_col), line_col)
    return window_count(words, time_col, ["word"], size, slide)


def steady_word_counts(
    lines: DataFrame, time_col: str = "arrival_ts", line_col: str = "line", size: str = "10 seconds", slide: str = "5 seconds",
    windows_together: int = 12,
) -> DataFrame:
    """The result of :func:`sliding_word_counts`, for long texts that arrive at a steady pace.

    A window then holds few texts and most of its words once, so counting before the shuffle
    saves nothing and every word would be moved.  Here whole texts are moved, once, to where
    ``windows_together`` windows in a row are counted.  All texts of these windows must fit in
    memory, so where many lines can arrive at once, use :func:`sliding_word_counts`.
    """
    size_us, slide_us = (pd.Timedelta(length) // pd.Timedelta(microseconds=1) for length in (size, slide))
    overlap = size_us // slide_us

    def count(texts: pa.Table) -> pa.Table:
        tokens = pc.split_pattern_regex(texts["text"].combine_chunks(), WORD_SEPARATORS)
        words = tokens.flatten().dictionary_encode()
        last_window = np.repeat(texts["last_window"].to_numpy(), pc.list_value_length(tokens).to_numpy())
        first = texts["windows"][0].as_py() * windows_together
        place = np.concatenate([last_window - first - back for back in range(overlap)])
        code = np.tile(words.indices.to_numpy().astype(np.int64), overlap)
        is_here = (place >= 0) & (place < windows_together)
        found, counts = np.unique(place[is_here] * len(words.dictionary) + code[is_here], return_counts=True)
        place, code = np.divmod(found, len(words.dictionary))
        return pa.table({"start": (first + place) * slide_us, "word": words.dictionary.take(pa.array(code)), "cnt": counts})

    # Windows are numbered by their start.
    time = F.unix_micros(time_col)
    last_window = ((time - F.pmod(time, F.lit(slide_us))) / slide_us).cast("bigint")
    texts = lines.where(F.col(time_col).isNotNull() & F.col(line_col).isNotNull()).select(
        last_window.alias("last_window"), F.lower(java_trim(F.col(line_col))).alias("text")
    )
    first_group, last_group = (F.floor((F.col("last_window") - back) / windows_together) for back in (overlap - 1, 0))
    grouped = texts.withColumn("windows", F.explode(F.sequence(first_group, last_group)))
    counts = grouped.repartition(default_ranges(lines), "windows").groupBy("windows").applyInArrow(count, "start bigint, word string, cnt bigint")
    bounds = [F.timestamp_micros(F.col("start") + us).alias(name) for name, us in (("window_start", 0), ("window_end", size_us))]
    return counts.select(*bounds, "word", "cnt")


def tokenize_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every text line with its place in the line."""
    lines = text_lines(spark, data_dir).select("line_id", "line")
    return tokenize_words(lines, "line", with_position=True).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word"
    )


def tokenize_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated field of every event line, untrimmed, with its place."""
    lines = read_table(spark, data_dir, "event_lines").select("line_id", "raw")
    return tokenize_delimited(lines, "raw").select("line_id", F.col("pos").cast("int").alias("pos"), "field")


def normalize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines in lower case, one row per line."""
    return normalize_text(read_table(spark, data_dir, "text_lines").select("line_id", "line"), "line")


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every word over all text lines."""
    words = tokenize_words(text_lines(spark, data_dir).select("line"), "line")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 10 s windows sliding by 5 s over arrival time, saved as a table."""
    counts = sliding_word_counts(text_lines(spark, data_dir))
    return write_table(counts, f"{new_run_dir(spark, 'sliding_word_count')}/counts")


def word_count_with_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding word counts with the window bounds also as ``HH:mm:ss`` (UTC), saved."""
    counts = with_hms_bounds(sliding_word_counts(text_lines(spark, data_dir)))
    return write_table(counts, f"{new_run_dir(spark, 'word_count_with_bounds')}/counts")


def tumbling_processing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 seconds of arrival time, the count of each word that arrived."""
    return sliding_word_counts(text_lines(spark, data_dir), size="5 seconds", slide=None)


def documents_with_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as lines arriving one per 500 ms in ``doc_id`` order."""
    arrival = F.timestamp_millis(F.lit(DOCUMENT_CADENCE_START_MS) + F.col("doc_id") * F.lit(DOCUMENT_CADENCE_MS))
    docs = spread(read_table(spark, data_dir, "documents"), "doc_id")
    return docs.select(arrival.alias("arrival_ts"), F.col("text").alias("line"))


def documents_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s / 5 s word counts over documents replayed at one per 500 ms."""
    return steady_word_counts(documents_with_cadence(spark, data_dir))


def result_sink(spark: SparkSession, data_dir: str, preview_rows: int = 5) -> DataFrame:
    """Write the sliding word counts to one folder, preview them, read them back.

    All tasks write their share, and the folder is committed once.
    """
    counts = sliding_word_counts(text_lines(spark, data_dir))
    path = f"{new_run_dir(spark, 'result_sink')}/counts"
    counts.write.parquet(path)
    written = spark.read.parquet(path)
    written.show(preview_rows, truncate=False)
    return written
