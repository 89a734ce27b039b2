"""Column expressions shared by the operators."""

from eventide.functions.text import (
    WORD_SEPARATORS,
    comma_fields,
    java_trim,
    parse_long_strict,
    word_tokens,
)
from eventide.functions.timefmt import epoch_ms, hms_utc, millis_to_timestamp

__all__ = [
    "WORD_SEPARATORS",
    "comma_fields",
    "epoch_ms",
    "hms_utc",
    "java_trim",
    "millis_to_timestamp",
    "parse_long_strict",
    "word_tokens",
]
