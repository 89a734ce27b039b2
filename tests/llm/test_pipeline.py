"""All stages of the corpus pipeline on a small table with odd rows, and on an empty one."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.documents import kept_rows, with_row_key

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(number: int, words: int = 80) -> str:
    return " ".join(f"{'the and of to a in is'.split()[(i + number) % 7]} {chr(97 + (i * number) % 26)}{(i * i + number) % 97}word" for i in range(words // 2))


def _run(spark, folder, rows):
    """The documents after each stage, as lists of rows."""
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        found.append((docs.columns, docs.collect()))
    return found


def test_every_stage_takes_effect(spark, scratch_dir):
    # Made-up documents: copies, near copies, an address, and texts that are no documents.
    rows = [(i, _prose(i), "en", "a", None) for i in range(1, 30)]
    rows += [(100, _prose(3).capitalize(), "en", None, None), (101, _prose(4) + " indeed", "en", None, None), (5, _prose(5), "en", "a", None)]
    rows += [(200, None, None, None, None), (201, "", "en", None, None), (202, "ha " * 500, "en", None, None), (203, "too short", None, None, None)]
    rows += [(300, _prose(300) + " write to jo@example.org", None, None, None)]
    (columns, good), (_, single), (_, distinct), (_, redacted), (_, packed) = _run(spark, scratch_dir, rows)
    names = [name.split()[0] for name in COLUMNS.split(", ")]
    assert columns == names
    assert Counter(map(tuple, good)) == Counter(row for row in rows if row[0] < 200 or row[0] == 300)
    assert len(single) == len(good) - 2 and 3 not in {row.doc_id for row in single}
    assert len(distinct) == len(single) - 1 and 101 not in {row.doc_id for row in distinct}
    texts = {row.doc_id: row.text for row in redacted}
    assert texts.pop(300).endswith("write to [email]")
    assert texts == {row.doc_id: row.text for row in distinct if row.doc_id != 300}
    assert {row.doc_id for row in packed} == {row.doc_id for row in distinct}


def test_no_documents(spark, scratch_dir):
    assert [rows for _, rows in _run(spark, scratch_dir, [])] == [[]] * 5


def test_rows_are_told_apart_even_if_equal(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a", "x", "y")] * 5, "doc_id long, text string, _row string, _slot string")
    keyed, key = with_row_key(docs)
    assert key == "_row_" and keyed.select(key).distinct().count() == 5

    def all_but_one(rows, carry):
        lowest = rows.agg(F.min(carry[0]).alias("row")).first().row
        marked = rows.select(F.struct(*carry).alias("document"))
        row = F.col(f"document.{carry[0]}")
        return marked.withColumn("kept", (row["file_path"] != lowest.file_path) | (row["row_index"] != lowest.row_index))

    docs.write.parquet(f"{scratch_dir}/docs")
    assert kept_rows(spark.read.parquet(f"{scratch_dir}/docs"), all_but_one).collect() == docs.limit(4).collect()
