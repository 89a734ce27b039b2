"""Processing time against event time: the acceptance table, watermarks and lateness."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.watermarks import (
    bounded_disorder_watermark,
    clock_watermark_count,
    clock_watermark_pairs,
    flag_late_tumbling,
    late_counts_by_delay,
)
from eventide.operators.windows import list_records, listing, record_text, window_count, window_sum

BASE_MS = 1_700_000_000_000  # a multiple of 10 s, like the base the demo sources wait for

# Three events of one key at seconds 13, 13 and 16; in the delayed variants one of the
# first two arrives at second 19.  Rows: (seq, event_s, arrival_s).
IN_ORDER = [(0, 13, 13), (1, 13, 13), (2, 16, 16)]
DELAYED_ARRIVAL = [(0, 13, 13), (1, 16, 16), (2, 19, 19)]
EVENT_TIME_DELAYED = [(0, 13, 13), (1, 16, 16), (2, 13, 19)]


def _records(spark, rows):
    data = [(seq, "k", BASE_MS + e * 1000, BASE_MS + a * 1000) for seq, e, a in rows]
    return spark.createDataFrame(data, "line_id long, key string, event_ms long, arrival_ms long").select(
        "line_id", "key", "event_ms",
        F.timestamp_millis("event_ms").alias("event_ts"),
        F.timestamp_millis("arrival_ms").alias("arrival_ts"),
    )


def _by_start(df):
    return {(r.window_start_ms - BASE_MS) // 1000: r.cnt for r in
            df.select(F.unix_millis("window_start").alias("window_start_ms"), "cnt").collect()}


def test_processing_time_in_order_is_correct(spark):
    counts = window_count(_records(spark, IN_ORDER), "arrival_ts", ["key"], "10 seconds", "5 seconds")
    assert _by_start(counts) == {5: 2, 10: 3, 15: 1}


def test_processing_time_with_delay_moves_a_record(spark):
    counts = window_count(_records(spark, DELAYED_ARRIVAL), "arrival_ts", ["key"], "10 seconds", "5 seconds")
    assert _by_start(counts) == {5: 1, 10: 3, 15: 2}


def test_event_time_with_clock_watermark_loses_the_late_pair(spark):
    counts = clock_watermark_count(_records(spark, EVENT_TIME_DELAYED), ["key"], lag_ms=0)
    assert _by_start(counts) == {5: 1, 10: 3, 15: 1}


def test_event_time_with_lagged_clock_keeps_it(spark):
    counts = clock_watermark_count(_records(spark, EVENT_TIME_DELAYED), ["key"], lag_ms=5_000)
    assert _by_start(counts) == {5: 2, 10: 3, 15: 1}


def test_clock_pairs_add_up(spark):
    records = _records(spark, EVENT_TIME_DELAYED)
    pairs = clock_watermark_pairs(records, lags_ms=(0, 5_000))
    assert pairs.count() == 2 * 2 * 3
    kept0 = pairs.where("lag_ms = 0 AND NOT is_late").groupBy("window_start").count().collect()
    assert sorted(r["count"] for r in kept0) == [1, 1, 3]


# Seven `key,epoch_ms` lines of the socket demo, in arrival order.
SOCKET_EVENTS = [1461756862000, 1461756866000, 1461756872000, 1461756873000, 1461756874000, 1461756876000,
                 1461756877000]


def _socket_records(spark, events):
    data = [(i, "k", ms, BASE_MS + i) for i, ms in enumerate(events)]
    return spark.createDataFrame(data, "line_id long, key string, event_ms long, arrival_ms long").select(
        "line_id", "key", "event_ms", F.timestamp_millis("event_ms").alias("event_ts"),
        F.timestamp_millis("arrival_ms").alias("arrival_ts"),
    )


def test_bounded_disorder_watermark_follows_the_largest_event(spark):
    marked = bounded_disorder_watermark(_socket_records(spark, SOCKET_EVENTS), 10_000, num_ranges=3)
    rows = sorted(marked.select("line_id", "watermark_ms", "watermark_before_ms").collect())
    assert [r.watermark_ms for r in rows] == [ms - 10_000 for ms in SOCKET_EVENTS]
    assert rows[0].watermark_before_ms == -10_000
    assert [r.watermark_before_ms for r in rows[1:]] == [ms - 10_000 for ms in SOCKET_EVENTS[:-1]]


def test_tumbling_listing_of_the_socket_demo(spark):
    flags = flag_late_tumbling(_socket_records(spark, SOCKET_EVENTS), "3 seconds", 10_000, num_ranges=2)
    assert flags.where("is_late").count() == 0
    text = record_text(F.col("key"), F.col("event_ms"))
    listed = flags.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"), listing([F.col("arrival_ts"), F.col("line_id")], text).alias("listing")
    )
    rows = {r.window_start_ms: (r.n, r.listing) for r in
            listed.select(F.unix_millis("window_start").alias("window_start_ms"), "n", "listing").collect()}
    assert sorted(n for n, _ in rows.values()) == [1, 1, 1, 2, 2]
    assert rows[1461756861000] == (1, "[(k,1461756862000)|11:34:22]")
    assert rows[1461756876000] == (2, "[(k,1461756876000)|11:34:36, (k,1461756877000)|11:34:37]")


def test_a_record_behind_the_watermark_counts_if_its_window_is_open(spark):
    # 74000 and 74001 arrive first; 63500 is 10.5 s behind but its window [63000, 66000)
    # only closes when the watermark reaches 65999.
    flags = flag_late_tumbling(_socket_records(spark, [74000, 74001, 63500, 90000, 61000]), "3 seconds", 10_000)
    late = {r.event_ms: r.is_late for r in flags.collect()}
    assert late == {74000: False, 74001: False, 63500: False, 90000: False, 61000: True}


def test_late_records_never_grow_with_the_delay(spark):
    events = [5_000, 30_000, 1_000, 29_000, 60_000, 20_000, 59_500, 10_000]
    counts = late_counts_by_delay(_socket_records(spark, events), [0, 1_000, 5_000, 10_000, 60_000], 3_000)
    late = [r.late_records for r in counts.orderBy("delay_ms").collect()]
    assert late == sorted(late, reverse=True)
    assert late[-1] == 0 and late[0] > 0


def test_combined_watermark_is_the_slowest_input_and_ties_are_all_slowest(spark):
    from eventide.operators.watermarks import input_watermarks

    rows = [(1, BASE_MS + 50_000), (1, BASE_MS + 20_000), (2, BASE_MS + 30_000), (3, BASE_MS + 30_000)]
    records = spark.createDataFrame(rows, "channel_id long, event_ms long").withColumn(
        "event_ts", F.timestamp_millis("event_ms")
    )
    marks = {
        r.channel_id: (r.records, r.channel_wm, r.combined_wm, r.is_slowest)
        for r in input_watermarks(records, "channel_id", 10_000).select(
            "channel_id",
            "records",
            F.unix_millis("channel_watermark_ts").alias("channel_wm"),
            F.unix_millis("combined_watermark_ts").alias("combined_wm"),
            "is_slowest",
        ).collect()
    }
    slowest = BASE_MS + 20_000
    assert marks == {
        1: (2, BASE_MS + 40_000, slowest, False),
        2: (1, slowest, slowest, True),
        3: (1, slowest, slowest, True),
    }


def test_overlapping_windows_add_up_panes_that_are_moved_once(spark):
    rows = [("a", s, s % 7) for s in range(0, 300, 3)] + [("b", 4, None), (None, 61, 5)]
    df = spark.createDataFrame(rows, "key string, s long, v long").withColumn("ts", F.timestamp_seconds("s"))
    found = window_sum(df, "ts", ["key"], "v", "1 minute", "5 seconds")
    expected: dict = {}
    for key, second, value in rows:
        for start in range(second - second % 5 - 55, second + 1, 5):
            total = expected.get((key, start))
            expected[key, start] = value if total is None else total + (value or 0)
    start = F.unix_seconds("window_start").alias("start")
    assert {(row.key, row.start): row.total for row in found.select("key", start, "total").collect()} == expected
    # Each row is in 12 windows, but they are formed after the last exchange.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and plan.index("Generate") < plan.index("Exchange")


def test_a_hot_window_is_listed_in_order_from_slices(spark):
    # Arrivals tie, span many slices, and are given out of order.
    rows = [(i, "hot", BASE_MS + i % 3000, BASE_MS + 40 * (i // 3)) for i in range(600)]
    shuffled = sorted(rows, key=lambda row: row[0] * 7919 % 600)
    df = spark.createDataFrame(shuffled, "line_id long, key string, event_ms long, arrival_ms long").repartition(5)
    found = list_records(df.withColumn("arrival_ts", F.timestamp_millis("arrival_ms")), ["key"]).first()
    listed = [int(item.split(",")[1].split(")")[0]) for item in found.listing.strip("[]").split(", ")]
    assert found.n_records == 600 and listed == [event_ms for _, _, event_ms, _ in rows]


def test_steady_word_counts_equal_those_counted_word_by_word(spark):
    from eventide.plans.words import sliding_word_counts, steady_word_counts

    texts = ["a B b  a\x0bA\tc\x1f", "", " \n", None, "İx ΣΣ Σ", "one,two a", "a a \U0001f600 a"]
    # Before and after 1970, on and beside the borders of windows and minutes.
    times = [-65_000_001, -60_000_000, -5_000_000, -1, 0, 4_999_999, 5_000_000, 55_000_000, 59_999_999, 60_000_000, 3_600_000_000]
    rows = [(time + 7 * i % 3, texts[(i + j) % len(texts)]) for i, time in enumerate(times) for j in range(5)] + [(None, "a")]
    lines = spark.createDataFrame(rows, "us long, line string").selectExpr("timestamp_micros(us) AS arrival_ts", "line")
    found, expected = steady_word_counts(lines), sliding_word_counts(lines)
    # Texts are moved, and no word is after that.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.columns == expected.columns
    assert sorted(found.collect()) == sorted(expected.collect())
