"""Keyed jobs over sensor readings: count windows, running folds, window sums and a
seeded shuffle.  ``seq`` orders a sensor's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.keyed import count_windows, running_aggregate, running_reduce
from eventide.operators.layout import seeded_partition
from eventide.operators.windows import window_sum
from eventide.sources.tables import read_table

COUNT_WINDOW_AVERAGE_SQL = """WITH r AS (
  SELECT sensor_id, seq, reading,
         (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 3 AS g
  FROM keyed_readings WHERE reading IS NOT NULL)
SELECT sensor_id, g AS group_index, sum(reading) / 3 AS avg
FROM r GROUP BY sensor_id, g HAVING count(*) = 3"""

COUNT_WINDOW_BUFFER_SQL = """WITH r AS (
  SELECT sensor_id, seq, reading,
         (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 3 AS g
  FROM keyed_readings WHERE reading IS NOT NULL)
SELECT sensor_id, g AS group_index, list(reading ORDER BY seq) AS readings, sum(reading) / 3 AS avg
FROM r GROUP BY sensor_id, g HAVING count(*) = 3"""

RUNNING_REDUCE_SQL = """SELECT seq, sensor_id, reading,
       CAST(sum(reading) OVER (PARTITION BY sensor_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM keyed_readings WHERE reading IS NOT NULL"""

RUNNING_AGGREGATE_SQL = """SELECT seq, sensor_id,
       count(*) OVER w AS running_count,
       sum(reading) OVER w / count(*) OVER w AS running_mean
FROM keyed_readings WHERE reading IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

WINDOW_SUM_SQL = """WITH t AS (SELECT sensor_id, reading, epoch_us(arrival_ts) // 1000 AS ms FROM keyed_readings),
w AS (SELECT *, (ms - (ms % 5000 + 5000) % 5000) - i * 5000 AS s FROM t, range(2) r(i))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       sensor_id, CAST(sum(reading) AS BIGINT) AS total
FROM w GROUP BY s, sensor_id"""

BOUNDED_SOURCE_SQL = "SELECT seq, sensor_id, reading, arrival_ts::TIMESTAMP AS arrival_ts FROM keyed_readings"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_readings")


def count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the mean of every three consecutive non-null readings."""
    return count_windows(_readings(spark, data_dir), "sensor_id", "seq", "reading", 3)


def count_window_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-window means with the three buffered readings of each group, in order."""
    return count_windows(_readings(spark, data_dir), "sensor_id", "seq", "reading", 3, keep_values=True)


def running_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each sensor's readings, one row per non-null reading."""
    return running_reduce(_readings(spark, data_dir), "sensor_id", "seq", "reading")


def running_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean of each sensor's readings, one row per non-null reading."""
    return running_aggregate(_readings(spark, data_dir), "sensor_id", "seq", "reading")


def window_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the sum of readings in 10 s windows sliding by 5 s over arrival time."""
    readings = _readings(spark, data_dir).select("arrival_ts", "sensor_id", "reading")
    return window_sum(readings, "arrival_ts", ["sensor_id"], "reading", "10 seconds", "5 seconds")


def shuffle_rows(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Each reading placed in one of ``n`` partitions drawn from its ``seq`` and the seed."""
    placed = seeded_partition(_readings(spark, data_dir).select("seq"), n, "seq", seed)
    return placed.select("seq", "part_index")
