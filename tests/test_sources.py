"""Table readers work on a single file and on a folder of part files alike."""

from __future__ import annotations

import datetime as dt

from eventide.sources.tables import read_table, read_table_stream, schema_of
from eventide.streaming.jobs import copy_stream
from eventide.streaming.runner import run_until_caught_up


def test_folder_tables_read_as_table_and_as_bounded_stream(spark, scratch_dir):
    t0 = dt.datetime(2026, 3, 14, 8, 0, 0)
    rows = [(seq, seq % 3, None if seq % 5 == 0 else seq * 7, t0) for seq in range(40)]
    data_dir = f"{scratch_dir}/tables"
    spark.createDataFrame(rows, schema_of("keyed_readings")).repartition(4).write.parquet(
        f"{data_dir}/keyed_readings.parquet"
    )
    table = read_table(spark, data_dir, "keyed_readings")
    assert sorted(table.collect()) == sorted(spark.createDataFrame(rows, schema_of("keyed_readings")).collect())
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    stream = read_table_stream(spark, data_dir, "keyed_readings", max_files_per_trigger=1)
    run_until_caught_up(copy_stream(stream, out, cp))
    assert sorted(spark.read.schema(schema_of("keyed_readings")).parquet(out).collect()) == sorted(table.collect())


def test_single_file_tables_stream_from_their_folder(spark, small_dir, scratch_dir):
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    run_until_caught_up(copy_stream(read_table_stream(spark, small_dir, "channels"), out, cp))
    streamed = spark.read.schema(schema_of("channels")).parquet(out)
    assert sorted(streamed.collect()) == sorted(read_table(spark, small_dir, "channels").collect())
