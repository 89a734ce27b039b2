"""Windows and UTC time-of-day text do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.windows import window_count, with_hms_bounds


def test_windows_and_hms_ignore_the_session_time_zone(spark):
    rows = [(1461756862000,), (1461756866000,), (1773475200538,)]

    def compute():
        df = spark.createDataFrame(rows, "ms long").withColumn("ts", F.timestamp_millis("ms"))
        counted = with_hms_bounds(window_count(df, "ts", [], "10 seconds", "5 seconds"))
        return sorted(
            (r.start_ms, r.start_hms, r.end_hms, r.cnt)
            for r in counted.select(F.unix_millis("window_start").alias("start_ms"), "start_hms", "end_hms", "cnt")
            .collect()
        )

    key = "spark.sql.session.timeZone"
    previous = spark.conf.get(key)
    try:
        in_utc = compute()
        spark.conf.set(key, "America/Los_Angeles")
        elsewhere = compute()
    finally:
        spark.conf.set(key, previous)
    assert in_utc == elsewhere
    assert (1461756855000, "11:34:15", "11:34:25", 1) in in_utc
