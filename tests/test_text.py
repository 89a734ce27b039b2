"""Tokenisers and line parsers on the edge cases of the classic Java line jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import comma_fields, parse_long_strict, word_tokens
from eventide.functions.timefmt import hms_utc
from eventide.operators.parse import classify_event_lines, tokenize_delimited, tokenize_words

# (line, normalized, filtered, raw): a tuple is (key, event_ms); "error" is a rejection
# to quarantine and "dropped" a silent drop.
PARSER_CASES = [
    ("Key,12", ("key", 12), ("Key", 12), ("Key", 12)),
    (" Key,12", ("key", 12), ("Key", 12), (" Key", 12)),
    ("k,12 ", ("k", 12), ("k", 12), "error"),
    ("k, 12", "error", "error", "error"),
    ("k,12,x", ("k", 12), "dropped", ("k", 12)),
    ("k,12,", ("k", 12), ("k", 12), ("k", 12)),
    (",12", ("", 12), ("", 12), ("", 12)),
    ("k,x", "error", "error", "error"),
    ("k,", "error", "dropped", "error"),
    ("k", "error", "dropped", "error"),
    ("", "error", "dropped", "error"),
    ("k,+12", ("k", 12), ("k", 12), ("k", 12)),
    ("k,-5", ("k", -5), ("k", -5), ("k", -5)),
    ("k,9223372036854775808", "error", "error", "error"),
    ("k,١٢", "error", "error", "error"),
    ("k;12", "error", "dropped", "error"),
    (",", "error", "dropped", "error"),
    ("\tK,12\r", ("k", 12), ("K", 12), "error"),
    (None, "error", "dropped", "error"),
]


def _outcome(row):
    if row.parse_status == "ok":
        return (row.key, row.event_ms)
    return "dropped" if row.parse_status == "dropped" else "error"


@pytest.mark.parametrize("mode, column", [("normalized", 1), ("filtered", 2), ("raw", 3)])
def test_parsers_follow_the_case_table(spark, mode, column):
    lines = spark.createDataFrame([(i, case[0]) for i, case in enumerate(PARSER_CASES)], "line_id long, raw string")
    rows = {r.line_id: r for r in classify_event_lines(lines, mode).collect()}
    for i, case in enumerate(PARSER_CASES):
        assert _outcome(rows[i]) == case[column], (mode, case[0])


def test_rejection_reasons(spark):
    lines = spark.createDataFrame([(1, None), (2, "k"), (3, "k,x"), (4, "k,1")], "line_id long, raw string")
    status = {r.line_id: r.parse_status for r in classify_event_lines(lines, "normalized").collect()}
    assert status == {1: "null_line", 2: "too_few_fields", 3: "bad_number", 4: "ok"}


def test_event_ts_is_the_epoch_milliseconds(spark):
    lines = spark.createDataFrame([(1, "k,1461756862000")], "line_id long, raw string")
    row = classify_event_lines(lines, "raw").select(F.unix_millis("event_ts").alias("ms")).first()
    assert row.ms == 1461756862000


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("\tA  b\n", ["a", "b"]),
        ("Hi, hi", ["hi,", "hi"]),
        ("", [""]),
        ("  ", [""]),
        ("a b c", ["a b", "c"]),
        ("x　y", ["x　y"]),
        ("A\x0bB\x0cC", ["a", "b", "c"]),
        (None, None),
    ],
)
def test_word_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(word_tokens(F.col("v")).alias("t")).first().t == tokens


@pytest.mark.parametrize(
    "line, fields",
    [("a,,b", ["a", "", "b"]), ("a,1,", ["a", "1"]), (",", []), (",,,", []), ("", [""]), (" K,1 ", [" K", "1 "]),
     (",a", ["", "a"]), (None, None)],
)
def test_comma_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(comma_fields(F.col("v")).alias("f")).first().f == fields


def test_tokenize_words_positions_and_nulls(spark):
    lines = spark.createDataFrame([(1, " One two  THREE "), (2, None), (3, "\t")], "line_id long, line string")
    rows = sorted((r.line_id, r.pos, r.word) for r in tokenize_words(lines, "line", with_position=True).collect())
    assert rows == [(1, 0, "one"), (1, 1, "two"), (1, 2, "three"), (3, 0, "")]


def test_tokenize_delimited_positions(spark):
    lines = spark.createDataFrame([(1, "a,,b"), (2, ","), (3, None), (4, "")], "line_id long, raw string")
    rows = sorted((r.line_id, r.pos, r.field) for r in tokenize_delimited(lines, "raw").collect())
    assert rows == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (4, 0, "")]


def test_strict_numbers(spark):
    values = ["12", "+12", "-12", " 12", "12 ", "1e3", "", "9223372036854775807", "-9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = [r.n for r in df.select(parse_long_strict(F.col("v")).alias("n")).collect()]
    assert parsed == [12, 12, -12, None, None, None, None, 9223372036854775807, -9223372036854775808]


def test_hms_is_utc_time_of_day(spark):
    df = spark.createDataFrame([(1461756862000,), (0,), (-1000,), (86_399_999,)], "ms long")
    assert [r.h for r in df.select(hms_utc(F.col("ms")).alias("h")).collect()] == [
        "11:34:22", "00:00:00", "23:59:59", "23:59:59",
    ]


def test_every_64_bit_event_time_is_parsed(spark):
    from eventide.operators.parse import accepted, classify_event_lines

    times = [-(2**63), 2**63 - 1, 32503680000000]
    lines = spark.createDataFrame([(i, f"k,{ms}") for i, ms in enumerate(times)], "line_id long, raw string")
    for mode in ("normalized", "filtered", "raw"):
        got = {r.line_id: (r.event_ms, r.event_ts is None) for r in accepted(classify_event_lines(lines, mode)).collect()}
        assert got == {0: (times[0], True), 1: (times[1], True), 2: (times[2], False)}


def test_lines_are_parsed_once_however_often_they_are_read(spark, scratch_dir):
    from eventide.operators.parse import parse_event_lines, parse_event_lines_once

    raws = [" A,5 ", "b,-7,x", "bad", None, "c,1x", f"d,{2**62}", ",,"]
    lines = spark.createDataFrame([(i, raw) for i, raw in enumerate(raws)], "line_id long, raw string")
    for kept, expected in zip(parse_event_lines_once(lines, scratch_dir), parse_event_lines(lines)):
        assert sorted(kept.collect()) == sorted(expected.select(kept.columns).collect())
        plan = kept.where("line_id > 1")._jdf.queryExecution().optimizedPlan().toString()
        assert "trim" not in plan and "split" not in plan
