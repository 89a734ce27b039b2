"""Laws that tie the jobs together, and checks for the jobs whose exact rows cannot be
stated in SQL (approximate, seeded or layout results), on the small tables."""

from __future__ import annotations

import glob
import math

import pytest
from pyspark.sql import functions as F

from eventide.plans import calls, common, corpus, events, lateness, layout_jobs, monitoring, readings, streams, words
from eventide.session import new_run_dir
from eventide.sources.tables import read_table
from tests.compare import diff, duckdb_connection


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_accepted_plus_quarantined_is_every_line(spark, small_dir):
    path = f"{new_run_dir(spark, 'laws')}/parsed"
    common.parse_event_table(spark, small_dir, "normalized", path)
    rejected = common.quarantine(spark, path)
    accepted = spark.read.parquet(path).where("parse_status = 'ok'")
    assert accepted.count() + rejected.count() == read_table(spark, small_dir, "event_lines").count()
    assert rejected.where(F.col("reason") != "null_line").where(F.col("raw").isNull()).count() == 0
    summary = events.parse_error_summary(spark, small_dir)
    assert _total(summary, "lines") == rejected.count()


def test_window_counts_agree_with_totals(spark, small_dir):
    sliding = words.sliding_word_count(spark, small_dir)
    totals = words.word_totals(spark, small_dir)
    assert _total(sliding, "cnt") == 2 * _total(totals, "cnt")
    tumbling = words.tumbling_processing_window(spark, small_dir)
    assert _total(tumbling, "cnt") == _total(totals, "cnt")
    halved = sliding.groupBy("word").agg((F.sum("cnt") / 2).alias("half"))
    assert halved.join(totals, "word").where(F.col("half") != F.col("cnt")).count() == 0


def test_arrival_and_event_time_counts_have_the_same_total(spark, small_dir):
    ordered = events.ordered_arrival_count(spark, small_dir)
    delayed = events.delayed_arrival_count(spark, small_dir)
    parsed = events.parse_events_normalized(spark, small_dir).count()
    assert _total(ordered, "cnt") == _total(delayed, "cnt") == 2 * parsed


def test_kept_clock_pairs_are_the_event_time_counts(spark, small_dir):
    pairs = events.clock_watermark_late_pairs(spark, small_dir)
    kept = pairs.where("lag_ms = 0 AND NOT is_late").groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("cnt"))
    counted = events.event_time_count(spark, small_dir)
    assert sorted(kept.collect()) == sorted(counted.select("window_start", "key", "cnt").collect())


def test_listing_holds_exactly_the_records_not_late(spark, small_dir):
    late = lateness.late_records(spark, small_dir)
    listed = lateness.tumbling_window_listing(spark, small_dir)
    assert _total(listed, "n_records") == late.where("NOT is_late").count()
    side = lateness.late_side_output(spark, small_dir)
    assert side.count() == late.where("is_late").count()
    assert side.where("closed_for_ms < 0").count() == 0


def test_error_rates_add_up_to_errors_per_minute(spark, small_dir):
    rates = calls.error_rate_per_service(spark, small_dir)
    per_minute = calls.errors_per_minute(spark, small_dir)
    assert _total(rates, "errors") == _total(per_minute, "errors")


def test_approximate_distinct_keys_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = events.distinct_keys_per_minute_approx(spark, data_dir)
    records = events.parse_events_normalized(spark, data_dir).withColumn("m", F.window("event_ts", "1 minute").start)
    distinct = records.groupBy("m").agg(F.count_distinct("key").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(distinct, approx.window_start == distinct.m)
    assert joined.count() == approx.count() == distinct.count()
    for row in joined.collect():
        assert row.records == row.n
        assert abs(row.approx_keys - row.exact) <= 0.05 * row.exact


def test_delay_quantiles_within_one_percent_of_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    quantiles = {r.channel_id: r for r in events.arrival_delay_quantiles(spark, data_dir).collect()}
    records = events.parse_events_normalized(spark, data_dir)
    lines = read_table(spark, data_dir, "event_lines").select("line_id", "channel_id", "arrival_ts")
    delays = records.select("line_id", "event_ms").join(lines, "line_id").select(
        "channel_id", (F.unix_millis("arrival_ts") - F.col("event_ms")).alias("d")
    )
    by_channel = {}
    for row in delays.collect():
        by_channel.setdefault(row.channel_id, []).append(row.d)
    assert set(by_channel) == set(quantiles)
    for channel, values in by_channel.items():
        values.sort()
        q = quantiles[channel]
        assert q.records == len(values) and q.min_delay_ms == values[0] and q.max_delay_ms == values[-1]
        for fraction, got in ((0.5, q.p50_ms), (0.9, q.p90_ms), (0.99, q.p99_ms)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (channel, fraction)
            target = fraction * len(values)
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * len(values)) + 1


def test_layout_jobs_keep_rows(spark, small_dir):
    lines = read_table(spark, small_dir, "event_lines").count()
    rebalanced = layout_jobs.rebalance_job(spark, small_dir).first()
    assert rebalanced.n_partitions == 3 and rebalanced.total_rows == lines
    assert rebalanced.max_rows - rebalanced.min_rows <= math.ceil(0.01 * lines / 3) + 1
    rescaled = {r.target_partitions: r for r in layout_jobs.rescale_job(spark, small_dir).collect()}
    assert rescaled[64].partitions == 64 and rescaled[4].partitions <= 4
    assert rescaled[4].total_rows == rescaled[64].total_rows == lines
    keyed = layout_jobs.partition_by_key_job(spark, small_dir)
    assert keyed.where("partitions != 1").count() == 0
    assert _total(keyed, "records") == events.parse_events_normalized(spark, small_dir).count()


def test_shuffle_rows_is_reproducible(spark, small_dir):
    first = readings.shuffle_rows(spark, small_dir)
    again = readings.shuffle_rows(spark, small_dir)
    assert sorted(first.collect()) == sorted(again.collect())
    assert first.count() == read_table(spark, small_dir, "keyed_readings").count()
    assert first.where("part_index < 0 OR part_index > 7").count() == 0


def test_corpus_feed_writes_the_excerpts(spark, small_dir):
    fed = streams.corpus_feed(spark, small_dir)
    excerpts = corpus.corpus_excerpts_job(spark, small_dir).select("doc_id", "draw", "excerpt")
    assert sorted(fed.collect()) == sorted(excerpts.collect())


def test_streams_without_fixed_output_match_their_tables(spark, small_dir):
    listing_stream = streams.tumbling_window_listing_stream(spark, small_dir)
    assert sorted(listing_stream.collect()) == sorted(lateness.tumbling_window_listing(spark, small_dir).collect())
    errors_stream = streams.errors_per_minute_stream(spark, small_dir)
    assert sorted(errors_stream.collect()) == sorted(calls.errors_per_minute(spark, small_dir).collect())
    clock_stream = streams.event_time_count_stream(spark, small_dir)
    assert sorted(clock_stream.collect()) == sorted(events.event_time_count(spark, small_dir).collect())


@pytest.mark.parametrize(
    "table, stream, job",
    [
        ("text_lines", streams.sliding_word_count_stream, words.sliding_word_count),
        ("keyed_readings", streams.count_window_average_stream, readings.count_window_average),
        ("event_lines", streams.event_time_count_stream, events.event_time_count),
        ("event_lines", streams.tumbling_window_listing_stream, lateness.tumbling_window_listing),
    ],
)
def test_streams_do_not_depend_on_the_order_of_files(spark, small_dir, scratch_dir, monkeypatch, table, stream, job):
    shuffled = read_table(spark, small_dir, table).repartition(4)
    shuffled.write.parquet(f"{scratch_dir}/{table}.parquet")
    monkeypatch.setattr(common, "FILES_PER_TRIGGER", 1)
    assert sorted(stream(spark, scratch_dir).collect()) == sorted(job(spark, small_dir).collect())


@pytest.mark.parametrize(
    "table, stream, sql",
    [
        ("call_logs", monitoring.live_error_monitor, monitoring.LIVE_ERROR_MONITOR_SQL),
        ("call_logs", monitoring.service_latency_per_minute, monitoring.SERVICE_LATENCY_PER_MINUTE_SQL),
        ("keyed_readings", monitoring.silent_sensor_alerts, monitoring.SILENT_SENSOR_ALERTS_SQL),
        ("keyed_readings", monitoring.count_window_average_ttl, monitoring.COUNT_WINDOW_AVERAGE_TTL_SQL),
    ],
)
def test_clock_driven_streams_do_not_depend_on_the_order_of_files(spark, small_dir, scratch_dir, monkeypatch, table, stream, sql):
    read_table(spark, small_dir, table).repartition(4).write.parquet(f"{scratch_dir}/{table}.parquet")
    monkeypatch.setattr(common, "FILES_PER_TRIGGER", 1)
    problem = diff(stream(spark, scratch_dir), duckdb_connection(small_dir), sql)
    assert problem is None, problem


def _python_tokens(text):
    import re

    if text is None:
        return []
    trimmed = text.strip("".join(chr(c) for c in range(0x21))).lower()
    return re.split(r"[ \t\n\x0b\f\r]+", trimmed)


def test_ingestion_time_counts_every_token_once(spark, small_dir):
    counted = _total(streams.ingestion_time(spark, small_dir), "cnt")
    lines = [r.line for r in read_table(spark, small_dir, "text_lines").select("line").collect()]
    assert counted == sum(len(_python_tokens(line)) for line in lines)


def test_corpus_word_counts_match_python_tokens_of_the_excerpts(spark, small_dir):
    counts = corpus.corpus_sliding_word_count(spark, small_dir)
    excerpts = [r.excerpt for r in corpus.corpus_excerpts_job(spark, small_dir).collect()]
    expected = {}
    for text in excerpts:
        for word in _python_tokens(text):
            expected[word] = expected.get(word, 0) + 2
    got = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("cnt").alias("n")).collect()}
    assert got == expected


def test_key_skew_report_threshold_and_ranks(spark, small_dir):
    report = events.key_skew_report(spark, small_dir).collect()
    per_key = events.parse_events_normalized(spark, small_dir).groupBy("key").count().collect()
    total = sum(r["count"] for r in per_key)
    heavy = sorted(((-r["count"], r.key.encode("utf-8"), r.key) for r in per_key if r["count"] * 100 >= total))
    assert [(r.key, r.rank) for r in sorted(report, key=lambda r: r.rank)] == [
        (key, i + 1) for i, (_, _, key) in enumerate(heavy)
    ]


def test_each_parser_job_leaves_its_rejected_lines_in_a_folder_of_their_own(spark, small_dir):
    from eventide.session import shared_dir

    before = set(glob.glob(f"{shared_dir(spark)}/eventide/parse_events_raw-*"))
    records = events.parse_events_raw(spark, small_dir).count()
    (run,) = set(glob.glob(f"{shared_dir(spark)}/eventide/parse_events_raw-*")) - before
    kept = spark.read.parquet(f"{run}/parsed/outcome=rejected")
    assert kept.where("parse_status = 'ok' or parse_status is null").count() == 0
    assert kept.count() + records == read_table(spark, small_dir, "event_lines").count()
    assert kept.count() == common.quarantine(spark, f"{run}/parsed").count()
