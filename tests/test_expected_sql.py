"""Every job with a statable result against its expected-result SQL, on the small tables and
on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from eventide.plans import actions, calls, events, lateness, layout_jobs, monitoring, orders, readings, streams, words
from tests.compare import diff, duckdb_connection

CASES = {
    "tokenize_words": (words.tokenize_words_job, words.TOKENIZE_WORDS_SQL),
    "tokenize_delimited": (words.tokenize_delimited_job, words.TOKENIZE_DELIMITED_SQL),
    "normalize_text": (words.normalize_text_job, words.NORMALIZE_TEXT_SQL),
    "word_totals": (words.word_totals, words.WORD_TOTALS_SQL),
    "sliding_word_count": (words.sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    "word_count_with_bounds": (words.word_count_with_bounds, words.WORD_COUNT_WITH_BOUNDS_SQL),
    "tumbling_processing_window": (words.tumbling_processing_window, words.TUMBLING_PROCESSING_WINDOW_SQL),
    "documents_sliding_word_count": (words.documents_sliding_word_count, words.DOCUMENTS_SLIDING_WORD_COUNT_SQL),
    "parse_events_normalized": (events.parse_events_normalized, events.PARSE_EVENTS_NORMALIZED_SQL),
    "parse_events_filtered": (events.parse_events_filtered, events.PARSE_EVENTS_FILTERED_SQL),
    "parse_events_raw": (events.parse_events_raw, events.PARSE_EVENTS_RAW_SQL),
    "parse_error_summary": (events.parse_error_summary, events.PARSE_ERROR_SUMMARY_SQL),
    "ordered_arrival_count": (events.ordered_arrival_count, events.ORDERED_ARRIVAL_COUNT_SQL),
    "delayed_arrival_count": (events.delayed_arrival_count, events.DELAYED_ARRIVAL_COUNT_SQL),
    "event_time_count": (events.event_time_count, events.EVENT_TIME_COUNT_SQL),
    "lagged_watermark_count": (events.lagged_watermark_count, events.LAGGED_WATERMARK_COUNT_SQL),
    "lagged_watermark_processing_count": (
        events.lagged_watermark_processing_count, events.LAGGED_WATERMARK_PROCESSING_COUNT_SQL,
    ),
    "clock_watermark_late_pairs": (events.clock_watermark_late_pairs, events.CLOCK_WATERMARK_LATE_PAIRS_SQL),
    "future_event_quarantine": (events.future_event_quarantine, events.FUTURE_EVENT_QUARANTINE_SQL),
    "key_skew_report": (events.key_skew_report, events.KEY_SKEW_REPORT_SQL),
    "window_contents": (events.window_contents, events.WINDOW_CONTENTS_SQL),
    "multi_input_watermark": (events.multi_input_watermark, events.MULTI_INPUT_WATERMARK_SQL),
    "watermark_audit": (lateness.watermark_audit, lateness.WATERMARK_AUDIT_SQL),
    "late_records": (lateness.late_records, lateness.LATE_RECORDS_SQL),
    "late_data_report": (lateness.late_data_report, lateness.LATE_DATA_REPORT_SQL),
    "watermark_delay_tradeoff": (lateness.watermark_delay_tradeoff, lateness.WATERMARK_DELAY_TRADEOFF_SQL),
    "tumbling_window_listing": (lateness.tumbling_window_listing, lateness.TUMBLING_WINDOW_LISTING_SQL),
    "late_side_output": (lateness.late_side_output, lateness.LATE_SIDE_OUTPUT_SQL),
    "allowed_lateness_counts": (lateness.allowed_lateness_counts, lateness.ALLOWED_LATENESS_COUNTS_SQL),
    "channel_watermark_lag": (lateness.channel_watermark_lag, lateness.CHANNEL_WATERMARK_LAG_SQL),
    "watermark_progress": (lateness.watermark_progress, lateness.WATERMARK_PROGRESS_SQL),
    "user_sessions": (actions.user_sessions, actions.USER_SESSIONS_SQL),
    "error_trace_hotspots": (calls.error_trace_hotspots, calls.ERROR_TRACE_HOTSPOTS_SQL),
    "service_outages": (calls.service_outages, calls.SERVICE_OUTAGES_SQL),
    "busiest_callers": (calls.busiest_callers, calls.BUSIEST_CALLERS_SQL),
    "call_routes": (calls.call_routes, calls.CALL_ROUTES_SQL),
    "live_error_monitor": (monitoring.live_error_monitor, monitoring.LIVE_ERROR_MONITOR_SQL),
    "silent_sensor_alerts": (monitoring.silent_sensor_alerts, monitoring.SILENT_SENSOR_ALERTS_SQL),
    "service_latency_per_minute": (monitoring.service_latency_per_minute, monitoring.SERVICE_LATENCY_PER_MINUTE_SQL),
    "count_window_average_ttl": (monitoring.count_window_average_ttl, monitoring.COUNT_WINDOW_AVERAGE_TTL_SQL),
    "window_disorder": (lateness.window_disorder, lateness.WINDOW_DISORDER_SQL),
    "count_window_average": (readings.count_window_average, readings.COUNT_WINDOW_AVERAGE_SQL),
    "count_window_buffer": (readings.count_window_buffer, readings.COUNT_WINDOW_BUFFER_SQL),
    "running_reduce": (readings.running_reduce_job, readings.RUNNING_REDUCE_SQL),
    "running_aggregate": (readings.running_aggregate_job, readings.RUNNING_AGGREGATE_SQL),
    "window_sum": (readings.window_sum_job, readings.WINDOW_SUM_SQL),
    "errors_per_minute": (calls.errors_per_minute, calls.ERRORS_PER_MINUTE_SQL),
    "error_rate_per_service": (calls.error_rate_per_service, calls.ERROR_RATE_PER_SERVICE_SQL),
    "window_count": (calls.window_count_job, calls.WINDOW_COUNT_SQL),
    "orders_per_type_per_minute": (orders.orders_per_type_per_minute, orders.ORDERS_PER_TYPE_PER_MINUTE_SQL),
    "keyed_map": (actions.keyed_map_job, actions.KEYED_MAP_SQL),
    "stateful_distinct": (actions.stateful_distinct, actions.STATEFUL_DISTINCT_SQL),
    "partition_by_key": (layout_jobs.partition_by_key_job, layout_jobs.PARTITION_BY_KEY_SQL),
    "gather": (layout_jobs.gather_job, layout_jobs.GATHER_SQL),
    "replicate": (layout_jobs.replicate_job, layout_jobs.REPLICATE_SQL),
    "bounded_source": (streams.bounded_source, readings.BOUNDED_SOURCE_SQL),
    "line_stream": (streams.line_stream, streams.LINE_STREAM_SQL),
    "restartable_sink": (streams.restartable_sink, streams.RESTARTABLE_SINK_SQL),
    "dedupe_redelivered_logs": (streams.dedupe_redelivered_logs, streams.DEDUPE_REDELIVERED_LOGS_SQL),
    "stateful_distinct_stream": (streams.stateful_distinct_stream, actions.STATEFUL_DISTINCT_STREAM_SQL),
    "keyed_map_stream": (streams.keyed_map_stream, actions.KEYED_MAP_SQL),
    "running_totals_upsert": (streams.running_totals_upsert, streams.RUNNING_TOTALS_UPSERT_SQL),
    "running_aggregate_stream": (streams.running_aggregate_stream, streams.RUNNING_AGGREGATE_STREAM_SQL),
    "order_status_upsert": (streams.order_status_upsert, streams.ORDER_STATUS_UPSERT_SQL),
    "order_completion_times": (streams.order_completion_times, streams.ORDER_COMPLETION_TIMES_SQL),
    "count_window_average_stream": (streams.count_window_average_stream, readings.COUNT_WINDOW_AVERAGE_SQL),
    "count_window_buffer_stream": (streams.count_window_buffer_stream, readings.COUNT_WINDOW_BUFFER_SQL),
    "pending_count_windows": (streams.pending_count_windows, streams.PENDING_COUNT_WINDOWS_SQL),
    "sliding_word_count_stream": (streams.sliding_word_count_stream, words.SLIDING_WORD_COUNT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    problem = diff(job(spark, path), con, sql)
    assert problem is None, problem
