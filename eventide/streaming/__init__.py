"""Structured Streaming jobs, bounded runs, end-of-input flushing and idempotent sinks."""
