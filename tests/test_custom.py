"""User extension points: map, flat map, per-window and per-key processing."""

from __future__ import annotations

import pytest

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.custom import flat_map_records, map_records, process_keyed, process_window
from eventide.plans.calls import route_of


def test_map_records_with_columns_and_with_pandas(spark):
    df = spark.createDataFrame([(1, "A"), (2, None)], "id long, s string")
    assert [r.s for r in map_records(df, {"id": F.col("id"), "s": F.lower("s")}).orderBy("id").collect()] == ["a", None]
    doubled = map_records(df, fn=lambda b: pd.DataFrame({"id": b["id"] * 2}), schema="id long")
    assert sorted(r.id for r in doubled.collect()) == [2, 4]


def test_map_records_with_a_function_on_arrow_arrays(spark):
    routes = {
        "/v1/stock/4711/reserve": "/v1/stock/{id}/reserve",
        "/v2/search?q=12": "/v2/search",
        "/V1/a7//12/": "/V1/a7//{id}/",
        "/1/2/3": "/{id}/{id}/{id}",
        "12&x\ny": "{id}",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(path,) for path in routes], "path string")
    out = map_records(df, {"path": F.col("path"), "route": F.arrow_udf(route_of, "string")("path")})
    assert {r.path: r.route for r in out.collect()} == routes
    again = map_records(out, {"route": F.col("route"), "again": F.arrow_udf(route_of, "string")("route")})
    assert again.where("not (route <=> again)").count() == 0


def test_flat_map_records(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "")], "id long, s string")

    def words(batch):
        exploded = batch.assign(w=batch["s"].str.split()).explode("w").dropna(subset=["w"])
        return exploded[["id", "w"]]

    out = sorted((r.id, r.w) for r in flat_map_records(df, words, "id long, w string").collect())
    assert out == [(1, "a"), (1, "b")]


def test_process_window_sees_bounds_and_all_records(spark):
    rows = [("k", 1_000), ("k", 2_500), ("k", 3_100), ("j", 1_000)]
    df = spark.createDataFrame(rows, "key string, ms long").withColumn("ts", F.timestamp_millis("ms"))

    def span(group):
        return pd.DataFrame(
            {"key": [group["key"].iloc[0]], "start": [group["window_start"].iloc[0]],
             "n": [len(group)], "span_ms": [int(group["ms"].max() - group["ms"].min())]}
        )

    out = process_window(df, ["key"], "ts", span, "key string, start timestamp, n long, span_ms long", "3 seconds")
    got = sorted((r.key, r.n, r.span_ms) for r in out.collect())
    assert got == [("j", 1, 0), ("k", 1, 0), ("k", 2, 1_500)]


def test_process_keyed_carries_state_in_order(spark):
    rows = [(i, "hot" if i % 2 else f"k{i % 5}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")

    def running_max_gap(key, state, batch):
        last = state
        gaps = []
        for v in batch["v"]:
            gaps.append(0 if last is None else v - last)
            last = v
        return last, pd.DataFrame({"seq": batch["seq"], "gap": gaps})

    out = process_keyed(df, "key", ["seq"], running_max_gap, "seq long, gap long", num_partitions=3)
    got = {r.seq: r.gap for r in out.collect()}
    expected, last = {}, {}
    for seq, key, v in rows:
        expected[seq] = 0 if key not in last else v - last[key]
        last[key] = v
    assert got == expected


def test_process_window_rejects_streams(spark):
    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError, match="process_closed_windows"):
        process_window(stream, ["value"], "timestamp", lambda rows: rows, "value long", "3 seconds")
