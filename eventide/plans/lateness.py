"""Bounded-disorder watermark jobs: audit, late flags, reports, delay trade-off and the
3-second window listing that drops late records.

The watermark before a record is the largest event time of all earlier records in
arrival order (``arrival_ts``, then ``line_id``; 0 when there is none) minus the delay.
A record is late for its window when the window's last millisecond is at or before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import difference, millis_to_timestamp
from eventide.operators.scan import ordered_scan
from eventide.operators.watermarks import bounded_disorder_watermark, flag_late_tumbling, late_counts_by_delay
from eventide.operators.windows import list_records, with_window
from eventide.plans.common import event_records, stream_parse_event_lines
from eventide.plans.events import parsed_events_sql
from eventide.plans.streams import run_in_order
from eventide.session import new_run_dir, write_table
from eventide.streaming import progress

WATERMARK_DELAYS_MS = (0, 1_000, 5_000, 10_000, 60_000, 600_000)

_ARRIVAL_MARKS = """marks AS (
  SELECT *, greatest(0, coalesce(max(event_ms) OVER (ORDER BY arrival_ts, line_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS prev_max,
         greatest(0, max(event_ms) OVER (ORDER BY arrival_ts, line_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS max_event_ms,
         event_ms - (event_ms % 3000 + 3000) % 3000 AS s
  FROM ok)"""

WATERMARK_AUDIT_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS}
SELECT line_id, key, event_ms, max_event_ms, max_event_ms - 10000 AS watermark_ms,
       max_event_ms - event_ms AS behind_ms
FROM marks"""

LATE_RECORDS_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS}
SELECT line_id, key, event_ms, make_timestamp(s * 1000) AS window_start,
       prev_max - 10000 AS watermark_ms, s + 3000 - 1 <= prev_max - 10000 AS is_late
FROM marks"""

LATE_DATA_REPORT_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS}
SELECT channel_id, count(*) AS records, count(*) FILTER (WHERE s + 3000 - 1 <= prev_max - 10000) AS late_records,
       count(*) FILTER (WHERE s + 3000 - 1 <= prev_max - 10000) / count(*) AS late_share
FROM marks GROUP BY channel_id"""

WATERMARK_DELAY_TRADEOFF_SQL = f"""WITH {parsed_events_sql('normalized')},
{_ARRIVAL_MARKS}
SELECT d.delay_ms, count(*) AS records,
       count(*) FILTER (WHERE s + 3000 - 1 <= prev_max - d.delay_ms) AS late_records,
       count(*) FILTER (WHERE s + 3000 - 1 <= prev_max - d.delay_ms) / count(*) AS late_share
FROM marks, (VALUES (0::BIGINT), (1000::BIGINT), (5000::BIGINT), (10000::BIGINT), (60000::BIGINT),
                    (600000::BIGINT)) d(delay_ms)
GROUP BY d.delay_ms"""

TUMBLING_WINDOW_LISTING_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS}
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3000) * 1000) AS window_end,
       count(*) AS n_records,
       '[' || string_agg('(' || key || ',' || event_ms || ')|' || strftime(event_ts, '%H:%M:%S'), ', '
                         ORDER BY arrival_ts, line_id) || ']' AS listing
FROM marks WHERE NOT (s + 3000 - 1 <= prev_max - 10000)
GROUP BY key, s"""


WATERMARK_PROGRESS_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS},
placed AS (SELECT *, epoch_us(arrival_ts) // 60000000 AS m, s + 2999 <= prev_max - 10000 AS is_late FROM marks),
minutes AS (SELECT m, count(*) AS records, count(*) FILTER (WHERE is_late) AS late_records, max(max_event_ms) - 10000 AS watermark_ms
            FROM placed GROUP BY m),
windows AS (SELECT key, s, min(m) AS opened FROM placed WHERE NOT is_late GROUP BY key, s),
lives AS (SELECT opened, (SELECT min(m) FROM minutes WHERE watermark_ms >= s + 2999) AS closed FROM windows)
SELECT make_timestamp(m * 60000000) AS minute_start, records, late_records, watermark_ms,
       (SELECT count(*) FROM lives WHERE closed = m) AS windows_closed,
       (SELECT count(*) FROM lives WHERE opened <= m AND (closed IS NULL OR closed > m)) AS windows_open
FROM minutes"""

LATE_SIDE_OUTPUT_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS}
SELECT line_id, channel_id, key, event_ms, make_timestamp(s * 1000) AS window_start,
       make_timestamp((s + 3000) * 1000) AS window_end, prev_max - 10000 AS watermark_ms,
       prev_max - 10000 - (s + 3000 - 1) AS closed_for_ms
FROM marks WHERE s + 3000 - 1 <= prev_max - 10000"""

ALLOWED_LATENESS_COUNTS_SQL = f"""WITH {parsed_events_sql('raw')},
{_ARRIVAL_MARKS},
late AS (SELECT *, prev_max - 10000 - (s + 3000 - 1) AS closed_for FROM marks)
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3000) * 1000) AS window_end,
       count(*) FILTER (WHERE closed_for < 0) AS first_cnt, count(*) FILTER (WHERE closed_for < 60000) AS final_cnt,
       count(*) FILTER (WHERE closed_for >= 60000) AS dropped_cnt
FROM late GROUP BY key, s"""

CHANNEL_WATERMARK_LAG_SQL = f"""WITH {parsed_events_sql('normalized')},
r AS (SELECT channel_id, event_ms, epoch_us(arrival_ts) // 60000000 AS m FROM ok),
grid AS (SELECT m, channel_id FROM (SELECT DISTINCT m FROM r)
         JOIN (SELECT channel_id, min(m) AS first_m FROM r GROUP BY channel_id) ON m >= first_m),
own AS (SELECT grid.m, grid.channel_id, count(r.m) AS records, max(event_ms) AS newest
        FROM grid LEFT JOIN r ON r.m = grid.m AND r.channel_id = grid.channel_id GROUP BY ALL),
top AS (SELECT *, greatest(0, max(newest) OVER (PARTITION BY channel_id ORDER BY m)) - 10000 AS mark FROM own),
both_marks AS (SELECT *, min(mark) OVER (PARTITION BY m) AS combined FROM top)
SELECT make_timestamp(m * 60000000) AS minute_start, channel_id, records, combined AS combined_watermark_ms,
       combined - newest AS lag_ms, mark = combined AS holds_back
FROM both_marks"""

WINDOW_DISORDER_SQL = f"""WITH {parsed_events_sql('normalized')},
w AS (
  SELECT key, event_ms - (event_ms % 3000 + 3000) % 3000 AS s, event_ms,
         max(event_ms) OVER (PARTITION BY key, event_ms - (event_ms % 3000 + 3000) % 3000
                             ORDER BY arrival_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ok)
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3000) * 1000) AS window_end,
       count(*) AS records, count(*) FILTER (WHERE event_ms < prev_max) AS overtaken,
       coalesce(max(prev_max - event_ms) FILTER (WHERE event_ms < prev_max), 0) AS max_overtaken_ms
FROM w GROUP BY key, s"""


def watermark_audit(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """For every record in arrival order: largest event time so far and the watermark."""
    records = event_records(spark, data_dir, "raw", job="watermark_audit").select(
        "line_id", "arrival_ts", "key", "event_ms"
    )
    marked = bounded_disorder_watermark(records, delay_ms)
    return marked.select(
        "line_id",
        "key",
        "event_ms",
        "max_event_ms",
        "watermark_ms",
        difference(F.col("max_event_ms"), F.col("event_ms")).alias("behind_ms"),
    )


def _late_flags(spark: SparkSession, data_dir: str, mode: str = "raw") -> DataFrame:
    records = event_records(spark, data_dir, mode, job="late_records").select(
        "line_id", "channel_id", "arrival_ts", "key", "event_ms", "event_ts"
    )
    return flag_late_tumbling(records, "3 seconds", 10_000)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record flagged late or not for its 3 s window under a 10 s disorder bound."""
    return _late_flags(spark, data_dir).select(
        "line_id", "key", "event_ms", "window_start", "watermark_ms", "is_late"
    )


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how many records the 10 s disorder bound drops as late."""
    flags = _late_flags(spark, data_dir)
    return (
        flags.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("is_late").cast("bigint")).alias("late_records"))
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records for several watermark delays, to choose one."""
    records = event_records(spark, data_dir, "normalized", job="watermark_delay_tradeoff").select(
        "line_id", "arrival_ts", "event_ms"
    )
    return late_counts_by_delay(records, WATERMARK_DELAYS_MS, size_ms=3_000)


def tumbling_window_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3 s event-time window, its on-time records in arrival order.

    The lines are ingested as a bounded, restartable line stream that parses them and
    quarantines rejected lines; the watermark and listing are then computed exactly
    over the parsed records.
    """
    run = new_run_dir(spark, "tumbling_window_listing")
    records = stream_parse_event_lines(spark, data_dir, "raw", run)
    flags = flag_late_tumbling(records, "3 seconds", 10_000)
    kept = flags.where(~F.col("is_late"))
    return list_records(kept, ["key", "window_last_ms", "window_start", "window_end"]).drop("window_last_ms")


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records a 10 s disorder bound drops from closed 3 s windows, kept as a table.

    Instead of discarding late data, each dropped (record, window) pair is kept with the
    watermark it missed and how long its window had been closed (``closed_for_ms``).
    """
    flags = _late_flags(spark, data_dir)
    late = flags.where(F.col("is_late")).select(
        "line_id",
        "channel_id",
        "key",
        "event_ms",
        "window_start",
        "window_end",
        "watermark_ms",
        difference(F.col("watermark_ms"), F.col("window_last_ms")).alias("closed_for_ms"),
    )
    return late


def window_disorder(spark: SparkSession, data_dir: str, size: str = "3 seconds") -> DataFrame:
    """Per key and event-time window: records, records overtaken by a later-stamped one.

    A record is overtaken when an earlier arrival of the same key and window carries a
    later event time; ``max_overtaken_ms`` is the largest such gap.  High counts mean the
    window needs a larger watermark delay for that key.  The running maximum per (key,
    window) is an ordered scan, so a hot key's windows are split over tasks.
    """
    records = event_records(spark, data_dir, "normalized", job="window_disorder").select(
        "line_id", "arrival_ts", "key", "event_ms", "event_ts"
    )
    windowed = with_window(records, "event_ts", size).withColumn(
        "_group", F.concat(F.unix_millis("window_start").cast("string"), F.lit("|"), F.col("key"))
    )
    scanned = ordered_scan(windowed, ["arrival_ts", "line_id"], "event_ms", partition_by="_group")
    behind = F.col("scan_prev_max") - F.col("event_ms")
    return scanned.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(behind > 0, 1)).alias("overtaken"),
        F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0).cast("bigint")).alias("max_overtaken_ms"),
    )


def allowed_lateness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per key and 3 s window when it first closes, and after a minute of corrections.

    Records that come later still are counted as dropped.
    """
    marked = bounded_disorder_watermark(event_records(spark, data_dir, "raw", job="allowed_lateness_counts"))
    # Wider than 64 bits, as event times can lie at either end of that range.
    start = F.col("event_ms").cast("decimal(20,0)") - F.pmod("event_ms", F.lit(3_000))
    closed_for = F.col("watermark_before_ms") - (F.col("_start") + 2_999)
    counts = marked.withColumn("_start", start).groupBy("key", "_start").agg(
        F.count_if(closed_for < 0).alias("first_cnt"),
        F.count_if(closed_for < 60_000).alias("final_cnt"),
        F.count_if(closed_for >= 60_000).alias("dropped_cnt"),
    )
    bound = lambda ms: millis_to_timestamp(F.expr(f"try_cast({ms} as bigint)"))
    return counts.select(
        "key", bound("_start").alias("window_start"), bound("_start + 3000").alias("window_end"),
        "first_cnt", "final_cnt", "dropped_cnt",
    )


def channel_watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of arrival and channel, how far it trails the combined watermark of all.

    A channel's watermark is 10 s behind its newest event time so far; the slowest channel
    holds the combined one back.
    """
    records = event_records(spark, data_dir, "normalized", job="channel_watermark_lag")
    minute = F.date_trunc("minute", "arrival_ts").alias("minute_start")
    # One row per channel and minute: small, whatever the number of records.
    active = write_table(
        records.groupBy("channel_id", minute).agg(F.count(F.lit(1)).alias("records"), F.max("event_ms").alias("newest")),
        f"{new_run_dir(spark, 'channel_watermark_lag')}/minutes",
    )
    so_far = Window.partitionBy("channel_id").orderBy("minute_start")
    one_minute = F.expr("interval 1 minute")
    until = F.coalesce(F.lead("minute_start").over(so_far) - one_minute, active.agg(F.max("minute_start")).scalar())
    known = active.select(
        "*", F.greatest(F.max("newest").over(so_far), F.lit(0).cast("bigint")).alias("top"), until.alias("until")
    )
    # A silent channel keeps its watermark in every minute until its next record.
    filled = known.withColumn("minute", F.explode(F.sequence("minute_start", "until", one_minute))).join(
        active.select(F.col("minute_start").alias("minute")).distinct(), "minute", "left_semi"
    )
    slowest = F.min("top").over(Window.partitionBy("minute"))
    spoke = F.col("minute") == F.col("minute_start")
    return filled.select(
        F.col("minute").alias("minute_start"),
        "channel_id",
        F.when(spoke, F.col("records")).otherwise(0).alias("records"),
        (slowest - 10_000).alias("combined_watermark_ms"),
        F.when(spoke, slowest - 10_000 - F.col("newest")).alias("lag_ms"),
        (F.col("top") == slowest).alias("holds_back"),
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of arrival: records, late ones, the watermark, and windows closed and still open."""
    run = new_run_dir(spark, "watermark_progress")
    run_in_order(spark, data_dir, "event_lines", [progress.MINUTE], run, progress.window_progress_step(run))
    return progress.progress_report(spark, run)
