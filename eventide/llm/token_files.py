"""Token files: a corpus as compressed token ids in the order of its documents.

A token file set is three Parquet tables below one path, readable from any store that Spark
reads.  ``frequencies`` holds the table that all blocks share.  ``blocks`` holds one row per
block of whole documents: their ids and token counts, and the entropy-coded tokens with
checkpoints and checksum.  ``starts`` holds the number of tokens before each block.  Blocks
don't depend on each other, so any number of tasks can read them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.entropy_coding import Coded, RangeCoder, scaled_frequencies
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

END_OF_DOCUMENT = 2

#: A block is closed once it holds so many tokens; a document is never split.
BLOCK_TOKENS = 1 << 18
#: Characters given to the tokenizer at a time; a longer text is encoded alone.
CHARACTERS_AT_ONCE = 100_000

_PLAIN = "shard int, block int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
_CODED = "words binary, places array<bigint>, states binary, checksum bigint"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _token_blocks(tokenizer_path: str, end_id: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks run side by side already; threads within them would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = True
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        size = 0

        def closed() -> pa.RecordBatch:
            lengths = [len(p) for p in parts]
            row = [[shard], [block], [size], [doc_ids], [lengths], [np.concatenate(parts).astype("<u4").tobytes()]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], _names(_PLAIN))

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int | None, list[int]]]:
            held: list[tuple[int | None, str]] = []
            characters = 0
            for i in range(batch.num_rows + 1):
                if i == batch.num_rows or characters >= CHARACTERS_AT_ONCE:
                    found = tokenizer.encode_batch_fast([text for _, text in held], add_special_tokens=False)
                    yield from ((doc_id, e.ids) for (doc_id, _), e in zip(held, found))
                    held, characters = [], 0
                if i < batch.num_rows:
                    held.append((batch.column(0)[i].as_py(), batch.column(1)[i].as_py() or ""))
                    characters += len(held[-1][1])

        for batch in batches:
            for doc_id, ids in encoded(batch):
                doc_ids.append(doc_id)
                parts.append(np.array([*ids, end_id], np.uint32))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield closed()
                    doc_ids, parts, size, block = [], [], 0, block + 1
        if parts:
            yield closed()

    return blocks


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            own = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
    present = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], ["id", "n"])


def _coder(frequencies: list) -> RangeCoder:
    table = np.zeros(max((row["id"] for row in frequencies), default=0) + 1, np.uint32)
    for row in frequencies:
        table[row["id"]] = row["frequency"]
    return RangeCoder(table)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Tokenizes whole texts and writes them below ``path``, a new folder, by ascending ``doc_id``.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Documents
    without an id come first, and rows that share an id follow each other.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    plain = write_table(
        ordered.mapInArrow(_token_blocks(tokenizer_path, end_id), _PLAIN), f"{new_run_dir(spark, 'token-files')}/plain"
    )
    # One row per id of the vocabulary.
    counts = plain.select("ids").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    by_id = np.zeros(max((row["id"] for row in counts), default=0) + 1, np.int64)
    for row in counts:
        by_id[row["id"]] = row["n"]
    table = scaled_frequencies(by_id)
    frequencies = [{"id": int(i), "frequency": int(table[i])} for i in np.flatnonzero(table)]
    spark.createDataFrame(frequencies, "id bigint, frequency bigint").coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(table)
        for batch in batches:
            for i in range(batch.num_rows):
                raw = batch.column("ids")[i].as_py()
                coded = coder.encode(np.frombuffer(raw, "<u4"))
                row = [coded.words.astype("<u4").tobytes(), coded.places, coded.states.astype("<u8").tobytes(), zlib.crc32(raw)]
                types = [pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.int64()]
                own = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:-1], *[pa.array([v], t) for v, t in zip(row, types)]],
                    [*own.schema.names[:-1], *_names(_CODED)],
                )

    # Where a block starts: the tokens of earlier shards, then those of earlier blocks.
    shards = plain.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = plain.select(
        "shard", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("in_shard")
    ).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("start"))
    coded = plain.mapInArrow(encode, f"{_PLAIN.removesuffix(', ids binary')}, {_CODED}")
    coded.write.parquet(f"{path}/blocks")
    starts.write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before, ``ids`` are 32-bit little-endian
    numbers.  A block that doesn't match its checksum raises an error.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").collect()
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/starts"), ["shard", "block"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(frequencies)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                coded = Coded(np.frombuffer(row["words"], "<u4"), np.array(row["places"]), np.frombuffer(row["states"], "<u8"))
                raw = coder.decode(coded, row["n_tokens"]).astype("<u4").tobytes()
                if zlib.crc32(raw) != row["checksum"]:
                    raise ValueError(f"shard {row['shard']}, block {row['block']}: the tokens don't match their checksum")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["start"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([raw[4 * b : 4 * e] for b, e in zip(begins, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and returns where each one lies."""
    path = f"{new_run_dir(spark, 'token-files')}/files"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
