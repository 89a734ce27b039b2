"""Jobs over ``key,epoch_ms`` event lines: parsing with quarantine, validation reports,
event-time and processing-time window counts, clock watermarks and input diagnostics.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import difference
from eventide.operators.parse import classify_event_lines
from eventide.operators.watermarks import clock_watermark_count, clock_watermark_pairs, input_watermarks
from eventide.operators.windows import list_records, window_aggregate, window_count, with_window
from eventide.plans.common import event_records
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).  The parser CTE mirrors the three parse modes.

_TRIM = r"regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_PREPARED = {"normalized": f"lower({_TRIM})", "filtered": _TRIM, "raw": "raw"}
_FIELD_RULE = {"normalized": "len(fields) >= 2", "filtered": "len(fields) = 2", "raw": "len(fields) >= 2"}


def parsed_events_sql(mode: str) -> str:
    return f"""parsed AS (
  SELECT line_id, channel_id, arrival_ts, raw, fields, fields[1] AS key,
         CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS event_ms
  FROM (SELECT *, CASE WHEN regexp_full_match(s, ',+') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS fields
        FROM (SELECT *, {_PREPARED[mode]} AS s FROM event_lines))),
ok AS (
  SELECT line_id, channel_id, arrival_ts, epoch_us(arrival_ts) // 1000 AS arrival_ms, key, event_ms,
         make_timestamp(event_ms * 1000) AS event_ts
  FROM parsed WHERE raw IS NOT NULL AND {_FIELD_RULE[mode]} AND event_ms IS NOT NULL)"""


_SLIDING_PAIRS = """pairs AS (
  SELECT *, (ms - (ms % 5000 + 5000) % 5000) - i * 5000 AS s FROM timed, range(2) r(i))"""

PARSE_EVENTS_NORMALIZED_SQL = f"WITH {parsed_events_sql('normalized')}\nSELECT line_id, key, event_ms, event_ts FROM ok"
PARSE_EVENTS_FILTERED_SQL = f"WITH {parsed_events_sql('filtered')}\nSELECT line_id, key, event_ms, event_ts FROM ok"
PARSE_EVENTS_RAW_SQL = f"WITH {parsed_events_sql('raw')}\nSELECT line_id, key, event_ms, event_ts FROM ok"

PARSE_ERROR_SUMMARY_SQL = f"""WITH {parsed_events_sql('normalized')},
r AS (SELECT channel_id, line_id,
             CASE WHEN raw IS NULL THEN 'null_line' WHEN len(fields) < 2 THEN 'too_few_fields'
                  WHEN event_ms IS NULL THEN 'bad_number' END AS reason
      FROM parsed)
SELECT channel_id, reason, count(*) AS lines, min(line_id) AS first_line_id
FROM r WHERE reason IS NOT NULL GROUP BY channel_id, reason"""


def _sliding_count_sql(mode: str, time_expr: str, late_rule: str = "TRUE") -> str:
    return f"""WITH {parsed_events_sql(mode)},
timed AS (SELECT *, {time_expr} AS ms FROM ok),
{_SLIDING_PAIRS}
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       key, count(*) AS cnt
FROM pairs WHERE {late_rule} GROUP BY s, key"""


ORDERED_ARRIVAL_COUNT_SQL = _sliding_count_sql("normalized", "event_ms")
DELAYED_ARRIVAL_COUNT_SQL = _sliding_count_sql("normalized", "arrival_ms")
EVENT_TIME_COUNT_SQL = _sliding_count_sql("normalized", "event_ms", "s + 10000 - 1 > arrival_ms")
LAGGED_WATERMARK_COUNT_SQL = _sliding_count_sql("filtered", "event_ms", "s + 10000 - 1 > arrival_ms - 5000")
LAGGED_WATERMARK_PROCESSING_COUNT_SQL = _sliding_count_sql("filtered", "arrival_ms")

CLOCK_WATERMARK_LATE_PAIRS_SQL = f"""WITH {parsed_events_sql('normalized')},
timed AS (SELECT *, event_ms AS ms FROM ok),
{_SLIDING_PAIRS}
SELECT lag_ms, line_id, key, make_timestamp(s * 1000) AS window_start,
       make_timestamp((s + 10000) * 1000) AS window_end, s + 10000 - 1 <= arrival_ms - lag_ms AS is_late
FROM pairs, (VALUES (0::BIGINT), (5000::BIGINT)) l(lag_ms)"""

FUTURE_EVENT_QUARANTINE_SQL = f"""WITH {parsed_events_sql('normalized')}
SELECT line_id, channel_id, key, event_ts, arrival_ts::TIMESTAMP AS arrival_ts, event_ms - arrival_ms AS ahead_ms
FROM ok WHERE event_ms > arrival_ms"""

KEY_SKEW_REPORT_SQL = f"""WITH {parsed_events_sql('normalized')},
k AS (SELECT key, count(*) AS records, sum(count(*)) OVER () AS total FROM ok GROUP BY key)
SELECT key, records, records / total AS share,
       CAST(row_number() OVER (ORDER BY records DESC, key) AS INTEGER) AS rank
FROM k WHERE records * 100 >= total"""

WINDOW_CONTENTS_SQL = f"""WITH {parsed_events_sql('raw')},
timed AS (SELECT *, event_ms - (event_ms % 3000 + 3000) % 3000 AS s FROM ok)
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3000) * 1000) AS window_end,
       count(*) AS n_records,
       '[' || string_agg('(' || key || ',' || event_ms || ')|' || strftime(event_ts, '%H:%M:%S'), ', '
                         ORDER BY arrival_ts, line_id) || ']' AS listing
FROM timed GROUP BY key, s"""

MULTI_INPUT_WATERMARK_SQL = f"""WITH {parsed_events_sql('normalized')},
c AS (SELECT channel_id, count(*) AS records, max(event_ts) AS max_event_ts,
             max(event_ts) - INTERVAL 10 SECOND AS channel_watermark_ts
      FROM ok GROUP BY channel_id)
SELECT c.channel_id, ch.channel_name, records, max_event_ts, channel_watermark_ts,
       min(channel_watermark_ts) OVER () AS combined_watermark_ts,
       channel_watermark_ts = min(channel_watermark_ts) OVER () AS is_slowest
FROM c LEFT JOIN channels ch ON ch.channel_id = c.channel_id"""

# ---------------------------------------------------------------------------------------


def _parsed(spark: SparkSession, data_dir: str, mode: str, job: str) -> DataFrame:
    return event_records(spark, data_dir, mode, job=job).select("line_id", "key", "event_ms", "event_ts")


def parse_events_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event lines after trimming and lower-casing; rejected lines go to quarantine."""
    return _parsed(spark, data_dir, "normalized", "parse_events_normalized")


def parse_events_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event lines after trimming, case kept; drop lines without exactly two fields
    and quarantine bad numbers."""
    return _parsed(spark, data_dir, "filtered", "parse_events_filtered")


def parse_events_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event lines exactly as received; rejected lines go to quarantine."""
    return _parsed(spark, data_dir, "raw", "parse_events_raw")


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and reason, how many lines the normalizing parser rejects."""
    classified = classify_event_lines(read_table(spark, data_dir, "event_lines"), "normalized")
    return (
        classified.where(F.col("parse_status") != "ok")
        .groupBy("channel_id", F.col("parse_status").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))
    )


def _sliding_key_counts(records: DataFrame, time_col: str) -> DataFrame:
    return window_count(records, time_col, ["key"], "10 seconds", "5 seconds")


def ordered_arrival_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, sliding 10 s / 5 s counts at event time, as under perfectly ordered arrival."""
    records = event_records(spark, data_dir, "normalized", job="ordered_arrival_count")
    # Times beyond the range of timestamps have windows, too, but no bounds that can be written.
    # Two windows hold each of them: the one that starts with its 5 s slot, and the one before.
    slot = F.floor(F.col("event_ms") / F.lit(5_000).cast("decimal(20,0)"))
    beyond = records.where("event_ts is null").select("key", F.explode(F.array(slot - 1, slot)).alias("slot"))
    counts = beyond.groupBy("key", "slot").agg(F.count(F.lit(1)).alias("cnt"))
    unknown = F.lit(None).cast("timestamp")
    return _sliding_key_counts(records, "event_ts").unionByName(
        counts.select(unknown.alias("window_start"), unknown.alias("window_end"), "key", "cnt")
    )


def delayed_arrival_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, sliding 10 s / 5 s counts by arrival time: delays move records later."""
    records = event_records(spark, data_dir, "normalized", job="delayed_arrival_count")
    return _sliding_key_counts(records, "arrival_ts")


def event_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, sliding event-time counts where the watermark is the clock at arrival."""
    run = new_run_dir(spark, "event_time_count")
    records = event_records(spark, data_dir, "normalized", job="event_time_count")
    counts = clock_watermark_count(records, ["key"], lag_ms=0)
    return write_table(counts.select("window_start", "window_end", "key", "cnt"), f"{run}/counts")


def lagged_watermark_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key (case kept), sliding event-time counts with the watermark 5 s behind the clock."""
    run = new_run_dir(spark, "lagged_watermark_count")
    records = event_records(spark, data_dir, "filtered", job="lagged_watermark_count")
    counts = clock_watermark_count(records, ["key"], lag_ms=5_000)
    return write_table(counts.select("window_start", "window_end", "key", "cnt"), f"{run}/counts")


def lagged_watermark_processing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lagged-watermark job with processing-time windows: the watermark has no effect."""
    records = event_records(spark, data_dir, "filtered", job="lagged_watermark_processing_count")
    return _sliding_key_counts(records, "arrival_ts")


def clock_watermark_late_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (lag, record, window) pair of 10 s / 5 s event-time windows, kept or late."""
    records = event_records(spark, data_dir, "normalized", job="clock_watermark_late_pairs")
    pairs = clock_watermark_pairs(records, lags_ms=(0, 5_000))
    return pairs.select("lag_ms", "line_id", "key", "window_start", "window_end", "is_late")


def future_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped later than their arrival, written to a quarantine table."""
    records = event_records(spark, data_dir, "normalized", job="future_event_quarantine")
    ahead = difference(F.col("event_ms"), F.unix_millis("arrival_ts"))
    future = records.where(ahead > 0).select(
        "line_id", "channel_id", "key", "event_ts", "arrival_ts", ahead.alias("ahead_ms")
    )
    return write_table(future, f"{new_run_dir(spark, 'future_event_quarantine')}/quarantine")


def key_skew_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the parsed records, largest first.

    Only keys above the share survive the filter, so at most ``1 / min_share`` rows
    reach the final ranking window.
    """
    records = event_records(spark, data_dir, "normalized", job="key_skew_report")
    per_key = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.agg(F.sum("records")).scalar()
    # records / total >= min_share, compared exactly in integers.
    share = Fraction(min_share).limit_denominator(1_000_000)
    heavy = per_key.where(F.col("records") * F.lit(share.denominator) >= total * F.lit(share.numerator))
    order = Window.orderBy(F.col("records").desc(), F.col("key").cast("binary"))
    return heavy.select(
        "key",
        "records",
        (F.col("records") / total).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per channel, exact min/max and approximate p50/p90/p99 of arrival delay in ms.

    ``percentile_approx`` merges mergeable sketches, so a hot channel is summarised
    map-side; with ``accuracy`` 10,000 the rank error is at most 0.01% of the records.
    """
    records = event_records(spark, data_dir, "normalized", job="arrival_delay_quantiles")
    delay = difference(F.unix_millis("arrival_ts"), F.col("event_ms")).alias("delay_ms")
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        records.select("channel_id", delay)
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("delay_ms").alias("min_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            q.alias("_q"),
        )
        .select(
            "channel_id",
            "records",
            "min_delay_ms",
            "max_delay_ms",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p90_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


def distinct_keys_per_minute_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per event-time minute: exact records and estimated distinct keys (HyperLogLog++)."""
    records = event_records(spark, data_dir, "normalized", job="distinct_keys_per_minute_approx")
    return window_aggregate(
        records,
        "event_ts",
        [],
        {"records": F.count(F.lit(1)), "approx_keys": F.approx_count_distinct("key", rsd)},
        "1 minute",
    )


def window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of a key in each 3 s event-time window, listed in arrival order."""
    records = event_records(spark, data_dir, "raw", job="window_contents")
    return list_records(with_window(records, "event_ts", "3 seconds"), ["key", "window_start", "window_end"])


def multi_input_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Each channel's event-time progress and watermark, and the combined (slowest) one."""
    records = event_records(spark, data_dir, "normalized", job="multi_input_watermark")
    marks = input_watermarks(records, "channel_id", delay_ms)
    channels = read_table(spark, data_dir, "channels").select("channel_id", "channel_name")
    return marks.join(channels, "channel_id", "left").select(
        "channel_id",
        "channel_name",
        "records",
        "max_event_ts",
        "channel_watermark_ts",
        "combined_watermark_ts",
        "is_slowest",
    )
