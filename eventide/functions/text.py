"""Text expressions with the exact semantics of the classic Java line-processing idioms.

All of them are built-in Catalyst expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set Java's String.trim removes from both ends.
# Spark's own trim removes only spaces.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Java's \s without the Unicode flag: space, tab, LF, VT, FF, CR.  No-break and
# ideographic spaces are deliberately not separators.
WORD_SEPARATORS = r"[ \t\n\x0B\f\r]+"

# An optional sign followed by ASCII digits only, nothing around them.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters U+0000-U+0020."""
    return F.btrim(col, F.lit(JAVA_TRIM_CHARS))


def word_tokens(col: Column) -> Column:
    """Array of words: trimmed, lower-cased, split on runs of ASCII white space.

    Punctuation stays attached.  A blank or all-white line gives one empty token and a
    null line gives null (no tokens after ``explode``).
    """
    return F.split(F.lower(java_trim(col)), WORD_SEPARATORS, -1)


def comma_fields(col: Column) -> Column:
    """Split on ',' like Java's ``String.split(",")``: trailing empty fields are dropped.

    An empty string gives one empty field, a string of commas only gives no fields and
    null gives null.
    """
    return (
        F.when(col.rlike(r"\A,+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(col, r",+\z", ""), ",", -1))
    )


def parse_long_strict(col: Column) -> Column:
    """Parse a signed 64-bit integer written as optional sign and ASCII digits.

    Returns null for anything else: blanks, other characters, non-ASCII digits, or a
    value outside the signed 64-bit range.
    """
    return F.when(col.rlike(_SIGNED_DIGITS), col.try_cast("bigint"))
