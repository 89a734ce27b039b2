"""Service call-log jobs: failed calls, failure rates and outages, call counts in sliding
windows, the busiest callers and the routes called.  Re-delivered copies (same ``log_id``)
count once, except in ``call_routes``, which keeps every record."""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.custom import flat_map_records, map_records
from eventide.operators.windows import window_aggregate, window_count
from eventide.sources.tables import read_table

_IS_FAILED = "status BETWEEN 500 AND 599"

ERRORS_PER_MINUTE_SQL = f"""WITH f AS (
  SELECT DISTINCT log_id, epoch_us(event_ts) // 60000000 AS m
  FROM call_logs WHERE event_ts IS NOT NULL AND {_IS_FAILED})
SELECT make_timestamp(m * 60000000) AS window_start, make_timestamp((m + 1) * 60000000) AS window_end,
       count(*) AS errors
FROM f GROUP BY m"""

ERROR_RATE_PER_SERVICE_SQL = f"""WITH c AS (
  SELECT log_id, service, epoch_us(event_ts) // 60000000 AS m, bool_or(coalesce({_IS_FAILED}, false)) AS failed
  FROM call_logs WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(m * 60000000) AS window_start, make_timestamp((m + 1) * 60000000) AS window_end,
       service, count(*) AS calls, count(*) FILTER (WHERE failed) AS errors,
       count(*) FILTER (WHERE failed) / count(*) AS error_rate
FROM c GROUP BY m, service"""

WINDOW_COUNT_SQL = """WITH c AS (
  SELECT DISTINCT log_id, service, epoch_us(event_ts) // 1000 AS ms FROM call_logs WHERE event_ts IS NOT NULL),
w AS (SELECT *, (ms - (ms % 5000 + 5000) % 5000) - i * 5000 AS s FROM c, range(2) r(i))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       service, count(*) AS cnt
FROM w GROUP BY s, service"""

ERROR_TRACE_HOTSPOTS_SQL = rf"""WITH c AS (
  SELECT DISTINCT log_id, service, regexp_extract_all(message, '(?m)^[ \t]*at ([^\n(]*)\(', 1) AS methods
  FROM call_logs WHERE {_IS_FAILED}),
f AS (SELECT log_id, service, methods[1] AS top, unnest(methods) AS method FROM c)
SELECT service, method, count(DISTINCT log_id) AS calls, count(*) AS frames,
       count(DISTINCT log_id) FILTER (WHERE top = method) AS top_calls
FROM f GROUP BY service, method"""

CALL_ROUTES_SQL = """SELECT log_id, event_ts::TIMESTAMP AS event_ts, service, status, latency_ms,
       array_to_string(list_transform(string_split(regexp_replace(endpoint, '(?s)[?&].*', ''), '/'),
                                      lambda part: CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{id}' ELSE part END), '/') AS route
FROM call_logs"""

BUSIEST_CALLERS_SQL = f"""WITH c AS (
  SELECT log_id, caller_id, epoch_us(event_ts) // 60000000 AS m, bool_or(coalesce({_IS_FAILED}, false)) AS failed
  FROM call_logs WHERE event_ts IS NOT NULL AND caller_id IS NOT NULL GROUP BY ALL),
n AS (SELECT m, caller_id, count(*) AS calls, count(*) FILTER (WHERE failed) AS errors FROM c GROUP BY m, caller_id)
SELECT make_timestamp(m * 60000000) AS window_start, make_timestamp((m + 1) * 60000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY m ORDER BY calls DESC, caller_id) AS INTEGER) AS rank, caller_id, calls, errors
FROM n QUALIFY rank <= 10"""

SERVICE_OUTAGES_SQL = f"""WITH c AS (
  SELECT log_id, service, epoch_us(event_ts) // 60000000 AS m, bool_or(coalesce({_IS_FAILED}, false)) AS failed
  FROM call_logs WHERE event_ts IS NOT NULL GROUP BY ALL),
bad AS (SELECT service, m, count(*) AS calls, count(*) FILTER (WHERE failed) AS errors
        FROM c GROUP BY service, m HAVING 10 * errors >= calls),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY service ORDER BY m) AS run FROM bad)
SELECT service, make_timestamp(min(m) * 60000000) AS outage_start, make_timestamp((max(m) + 1) * 60000000) AS outage_end,
       CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(errors) AS BIGINT) AS errors
FROM runs GROUP BY service, run"""


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_logs").where(F.col("event_ts").isNotNull())


def _distinct_calls(calls: DataFrame, *cols: str) -> DataFrame:
    """One row per call: copies share ``log_id`` and all other columns.

    Grouping on ``log_id`` spreads the work by call id, whatever the service skew.
    """
    return calls.select("log_id", *cols).distinct()


def errors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls (status 5xx) per event-time minute, copies counted once."""
    failed = _distinct_calls(_calls(spark, data_dir).where(F.expr(_IS_FAILED)), "event_ts")
    return window_aggregate(failed, "event_ts", [], {"errors": F.count(F.lit(1))}, "1 minute")


def _calls_and_errors(calls: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and event-time minute: ``calls`` and ``errors``, copies counted once."""
    marked = calls.withColumn("failed", F.coalesce(F.expr(_IS_FAILED), F.lit(False)))
    distinct = marked.groupBy("log_id", key, "event_ts").agg(F.max("failed").alias("failed"))
    return window_aggregate(
        distinct,
        "event_ts",
        [key],
        {"calls": F.count(F.lit(1)), "errors": F.count(F.when(F.col("failed"), 1))},
        "1 minute",
    )


def error_rate_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and event-time minute: calls, failed calls and the failure share."""
    return _calls_and_errors(_calls(spark, data_dir), "service").withColumn("error_rate", F.col("errors") / F.col("calls"))


def busiest_callers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most calls in each event-time minute, to find those that flood the services.

    Equal counts are ranked by ascending ``caller_id``.  Every task passes on its own best
    ``k`` callers of a minute only, so a minute with many callers stays small.
    """
    per_caller = _calls_and_errors(_calls(spark, data_dir).where("caller_id is not null"), "caller_id")
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("calls"), "caller_id")
    ranked = per_caller.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", "caller_id", "calls", "errors")


def service_outages(spark: SparkSession, data_dir: str, threshold_percent: int = 10) -> DataFrame:
    """Each outage of a service: its longest runs of minutes in which enough calls failed.

    A minute without calls ends an outage.  The runs are found among one row per service and
    bad minute, however many calls there were.
    """
    per_minute = _calls_and_errors(_calls(spark, data_dir), "service")
    bad = per_minute.where(F.col("errors") * 100 >= F.col("calls") * threshold_percent)
    # Within a run, the minute and its place among the bad minutes grow together.
    place = F.row_number().over(Window.partitionBy("service").orderBy("window_start"))
    runs = bad.withColumn("_run", F.unix_seconds("window_start") - place * 60)
    return runs.groupBy("service", "_run").agg(
        F.min("window_start").alias("outage_start"),
        F.max("window_end").alias("outage_end"),
        F.sum("calls").alias("calls"),
        F.sum("errors").alias("errors"),
    ).drop("_run")


def route_of(endpoint: pa.Array) -> pa.Array:
    """Request paths without parameters, and with ``{id}`` for every segment of digits."""
    path = pc.replace_substring_regex(endpoint, "(?s)[?&].*", "")
    # With each slash doubled, neighbouring segments don't share one.
    apart = pc.replace_substring(path, "/", "//")
    return pc.replace_substring(pc.replace_substring_regex(apart, "(^|/)[0-9]+(/|$)", r"\1{id}\2"), "//", "/")


def call_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call record with its route in place of its endpoint, to group calls of the same route."""
    kept = {name: F.col(name) for name in ("log_id", "event_ts", "service", "status", "latency_ms")}
    route = F.arrow_udf(route_of, "string")(F.col("endpoint"))
    return map_records(read_table(spark, data_dir, "call_logs"), {**kept, "route": route})


def window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, calls in 10 s event-time windows sliding by 5 s, copies counted once."""
    distinct = _distinct_calls(_calls(spark, data_dir), "service", "event_ts")
    return window_count(distinct, "event_ts", ["service"], "10 seconds", "5 seconds")


def trace_methods(calls: pd.DataFrame) -> pd.DataFrame:
    """The methods that each call's stack trace names: how often, and whether first."""
    frame = re.compile(r"^[ \t]*at ([^\n(]*)\(", re.MULTILINE)
    found = []
    for log_id, service, message in zip(calls["log_id"], calls["service"], calls["message"]):
        methods = frame.findall(message)
        found += [(log_id, service, m, methods.count(m), int(m == methods[0])) for m in dict.fromkeys(methods)]
    return pd.DataFrame(found, columns=["log_id", "service", "method", "frames", "is_top"])


def error_trace_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, the methods that stack traces of failed calls name, and how often."""
    failed = read_table(spark, data_dir, "call_logs").where(f"{_IS_FAILED} and message is not null")
    methods = flat_map_records(
        failed.select("log_id", "service", "message"),
        trace_methods,
        "log_id bigint, service string, method string, frames bigint, is_top bigint",
    )
    # Copies of a record give equal rows, which are much shorter than the traces.
    return methods.distinct().groupBy("service", "method").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("frames").alias("frames"), F.sum("is_top").alias("top_calls")
    )
