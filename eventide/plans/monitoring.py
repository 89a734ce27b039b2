"""Monitoring jobs that act by the clock: live error counts, latencies, silent sensors.

Most jobs replay a table as a stream whose clock is the recorded arrival time.  When the
input is exhausted, one tick tells the time at which the replay ends, and everything that
is over by then is emitted; later data would still be counted.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from eventide.plans.common import run_until_caught_up, table_stream
from eventide.plans.streams import run_in_order
from eventide.session import new_run_dir
from eventide.sources.tables import read_table
from eventide.streaming import clock, in_order, jobs
from eventide.streaming.runner import append_end_marker, marker_stream

TICKS = StructType([StructField("arrival_ts", TimestampType())])

LIVE_ERROR_MONITOR_SQL = """WITH c AS (SELECT DISTINCT log_id, service, status, epoch_ms(arrival_ts) AS ms FROM call_logs),
w AS (SELECT *, (ms // 5000 - i) * 5000 AS s FROM c, range(2) r(i))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end, service,
       count(*) AS calls, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM w GROUP BY s, service"""

SILENT_SENSOR_ALERTS_SQL = """WITH r AS (SELECT DISTINCT sensor_id, arrival_ts::TIMESTAMP AS t FROM keyed_readings),
n AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY sensor_id ORDER BY t), (SELECT max(t) FROM r)) AS next FROM r)
SELECT sensor_id, t AS last_seen_ts, t + INTERVAL 10 MINUTE AS alert_ts FROM n WHERE next > t + INTERVAL 10 MINUTE"""

SERVICE_LATENCY_PER_MINUTE_SQL = """WITH c AS (
  SELECT DISTINCT log_id, service, latency_ms, epoch_ms(event_ts) // 60000 * 60000 AS s, epoch_ms(arrival_ts) AS arrival
  FROM call_logs WHERE event_ts IS NOT NULL)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end, service,
       count(*) AS calls, quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.95) AS p95_ms,
       arg_max(log_id, (latency_ms, -log_id)) FILTER (WHERE latency_ms IS NOT NULL) AS slowest_log_id
FROM c WHERE s + 59999 > arrival - 5000 GROUP BY s, service"""

COUNT_WINDOW_AVERAGE_TTL_SQL = """WITH r AS (
  SELECT sensor_id, seq, reading, arrival_ts - lag(arrival_ts) OVER w > INTERVAL 10 MINUTE AS fresh
  FROM keyed_readings WHERE reading IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)),
runs AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY sensor_id ORDER BY seq) AS run FROM r),
g AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id, run ORDER BY seq) - 1) // 3 AS grp FROM runs)
SELECT sensor_id, max(seq) AS last_seq, sum(reading)::DOUBLE / 3 AS avg
FROM g GROUP BY sensor_id, run, grp HAVING count(*) = 3"""


def _replay(
    spark: SparkSession, data_dir: str, table: str, job: str, build: Callable[..., DataFrame], wait_ms: int = 0, until: str = "arrival_ts"
) -> DataFrame:
    """The output of ``build(rows, ticks, delay)`` once the clock is ``wait_ms`` past the last ``until``."""
    run = new_run_dir(spark, job)
    times = read_table(spark, data_dir, table).agg(
        F.min(F.unix_millis("arrival_ts")).alias("first"),
        F.max(F.unix_millis("arrival_ts")).alias("last"),
        F.max(F.unix_millis(until)).alias("until"),
    )
    first, last, end = (value or 0 for value in times.first())
    # Files of a finished table come in any order, so rows can lag by all the time it spans.
    delay_ms = last - first + 1

    def result() -> DataFrame:
        rows = table_stream(spark, data_dir, table)
        return build(rows, marker_stream(spark, f"{run}/ticks", TICKS), f"{delay_ms} milliseconds")

    run_until_caught_up(jobs.copy_stream(result(), f"{run}/out", f"{run}/cp"), spark)
    tick = pd.Timestamp(max(last, end) + wait_ms + delay_ms, unit="ms", tz="UTC").to_pydatetime()
    append_end_marker(spark, f"{run}/ticks", {"arrival_ts": tick}, TICKS)
    found = result()
    run_until_caught_up(jobs.copy_stream(found, f"{run}/out", f"{run}/cp"), spark)
    return spark.read.schema(found.schema).parquet(f"{run}/out")


def live_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s, each service's calls and failed calls of the last 10 s of arrival time."""
    return _replay(spark, data_dir, "call_logs", "live_error_monitor", clock.recent_calls, wait_ms=10_000)


def silent_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for every time a sensor has sent nothing for over 10 minutes."""

    def build(rows: DataFrame, ticks: DataFrame, delay: str) -> DataFrame:
        return clock.silences(rows, ticks, delay, "sensor_id", timeout_ms=600_000)

    return _replay(spark, data_dir, "keyed_readings", "silent_sensor_alerts", build)


def latency_summary(calls: pd.DataFrame) -> pd.DataFrame:
    """Calls, median, 95th percentile and slowest call of one window; copies count once."""
    calls = calls.drop_duplicates("log_id")
    timed = calls.dropna(subset=["latency_ms"]).sort_values(["latency_ms", "log_id"], ascending=[True, False])
    n = len(timed)
    at = lambda percent: int(timed["latency_ms"].iloc[-(-n * percent // 100) - 1]) if n else None
    slowest = int(timed["log_id"].iloc[-1]) if n else None
    return pd.DataFrame({"calls": [len(calls)], "p50_ms": [at(50)], "p95_ms": [at(95)], "slowest_log_id": [slowest]}).astype("Int64")


def service_latency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and minute, typical and worst latency of the calls in time for it.

    A minute closes 5 s after its end by the arrival clock.
    """

    def build(rows: DataFrame, ticks: DataFrame, delay: str) -> DataFrame:
        calls = rows.where("event_ts is not null").select("log_id", "service", "latency_ms", "event_ts", "arrival_ts")
        schema = "calls bigint, p50_ms int, p95_ms int, slowest_log_id bigint"
        return clock.process_closed_windows(
            calls, ticks, delay, "service", "event_ts", latency_summary, schema, size_ms=60_000, wait_ms=5_000
        )

    return _replay(spark, data_dir, "call_logs", "service_latency_per_minute", build, wait_ms=66_000, until="event_ts")


def count_window_average_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of three readings per sensor; a group without a reading for 10 minutes is dropped."""
    run = new_run_dir(spark, "count_window_average_ttl")
    step = in_order.expiring_count_windows_step(run, ttl_ms=600_000)
    run_in_order(spark, data_dir, "keyed_readings", ["seq", "unix_micros(arrival_ts)"], run, step)
    groups = spark.read.schema("sensor_id bigint, last_seq bigint, n bigint, total bigint").parquet(f"{run}/groups")
    return groups.where("n = 3").select("sensor_id", "last_seq", (F.col("total").cast("double") / 3.0).alias("avg"))
