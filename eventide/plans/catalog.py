"""The catalogue of ready-made jobs by name, for the command line and for tools.

Each entry maps a job name to its function ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import actions, calls, corpus, events, lateness, layout_jobs, monitoring, orders, readings, streams, words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "tokenize_words": words.tokenize_words_job,
    "tokenize_delimited": words.tokenize_delimited_job,
    "normalize_text": words.normalize_text_job,
    "word_totals": words.word_totals,
    "sliding_word_count": words.sliding_word_count,
    "word_count_with_bounds": words.word_count_with_bounds,
    "tumbling_processing_window": words.tumbling_processing_window,
    "documents_sliding_word_count": words.documents_sliding_word_count,
    "result_sink": words.result_sink,
    "parse_events_normalized": events.parse_events_normalized,
    "parse_events_filtered": events.parse_events_filtered,
    "parse_events_raw": events.parse_events_raw,
    "parse_error_summary": events.parse_error_summary,
    "ordered_arrival_count": events.ordered_arrival_count,
    "delayed_arrival_count": events.delayed_arrival_count,
    "event_time_count": events.event_time_count,
    "lagged_watermark_count": events.lagged_watermark_count,
    "lagged_watermark_processing_count": events.lagged_watermark_processing_count,
    "clock_watermark_late_pairs": events.clock_watermark_late_pairs,
    "future_event_quarantine": events.future_event_quarantine,
    "key_skew_report": events.key_skew_report,
    "arrival_delay_quantiles": events.arrival_delay_quantiles,
    "distinct_keys_per_minute_approx": events.distinct_keys_per_minute_approx,
    "window_contents": events.window_contents,
    "multi_input_watermark": events.multi_input_watermark,
    "watermark_audit": lateness.watermark_audit,
    "late_records": lateness.late_records,
    "late_data_report": lateness.late_data_report,
    "watermark_delay_tradeoff": lateness.watermark_delay_tradeoff,
    "tumbling_window_listing": lateness.tumbling_window_listing,
    "late_side_output": lateness.late_side_output,
    "window_disorder": lateness.window_disorder,
    "allowed_lateness_counts": lateness.allowed_lateness_counts,
    "channel_watermark_lag": lateness.channel_watermark_lag,
    "watermark_progress": lateness.watermark_progress,
    "count_window_average": readings.count_window_average,
    "count_window_buffer": readings.count_window_buffer,
    "running_reduce": readings.running_reduce_job,
    "running_aggregate": readings.running_aggregate_job,
    "window_sum": readings.window_sum_job,
    "shuffle_rows": readings.shuffle_rows,
    "errors_per_minute": calls.errors_per_minute,
    "error_rate_per_service": calls.error_rate_per_service,
    "window_count": calls.window_count_job,
    "error_trace_hotspots": calls.error_trace_hotspots,
    "service_outages": calls.service_outages,
    "busiest_callers": calls.busiest_callers,
    "call_routes": calls.call_routes,
    "orders_per_type_per_minute": orders.orders_per_type_per_minute,
    "keyed_map": actions.keyed_map_job,
    "stateful_distinct": actions.stateful_distinct,
    "user_sessions": actions.user_sessions,
    "partition_by_key": layout_jobs.partition_by_key_job,
    "rescale": layout_jobs.rescale_job,
    "gather": layout_jobs.gather_job,
    "replicate": layout_jobs.replicate_job,
    "rebalance": layout_jobs.rebalance_job,
    "corpus_excerpts": corpus.corpus_excerpts_job,
    "corpus_sliding_word_count": corpus.corpus_sliding_word_count,
    "corpus_feed": streams.corpus_feed,
    "bounded_source": streams.bounded_source,
    "line_stream": streams.line_stream,
    "restartable_sink": streams.restartable_sink,
    "dedupe_redelivered_logs": streams.dedupe_redelivered_logs,
    "stateful_distinct_stream": streams.stateful_distinct_stream,
    "keyed_map_stream": streams.keyed_map_stream,
    "running_totals_upsert": streams.running_totals_upsert,
    "running_aggregate_stream": streams.running_aggregate_stream,
    "order_status_upsert": streams.order_status_upsert,
    "order_completion_times": streams.order_completion_times,
    "count_window_average_stream": streams.count_window_average_stream,
    "count_window_buffer_stream": streams.count_window_buffer_stream,
    "pending_count_windows": streams.pending_count_windows,
    "sliding_word_count_stream": streams.sliding_word_count_stream,
    "tumbling_window_listing_stream": streams.tumbling_window_listing_stream,
    "merged_channels_window_count": streams.merged_channels_window_count,
    "event_time_count_stream": streams.event_time_count_stream,
    "errors_per_minute_stream": streams.errors_per_minute_stream,
    "ingestion_time": streams.ingestion_time,
    "live_error_monitor": monitoring.live_error_monitor,
    "silent_sensor_alerts": monitoring.silent_sensor_alerts,
    "service_latency_per_minute": monitoring.service_latency_per_minute,
    "count_window_average_ttl": monitoring.count_window_average_ttl,
}
