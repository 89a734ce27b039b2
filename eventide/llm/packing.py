"""Packing of tokenized documents into training sequences of one length.

A document longer than a sequence fills whole sequences first.  What is left falls into a
class by its size: class ``k`` holds pieces of which ``k`` fit into one sequence, so a
sequence of that class is complete after exactly ``k`` pieces, whatever their sizes.  No
search for a fitting gap is needed, and every worker packs its documents independently.

A piece much shorter than its share of the sequence would leave padding.  It is cut: its
head gets exactly the share of the next class, and the rest is classed again.  The few
pieces of unfinished sequences at the end of a partition follow each other and are cut
where a sequence ends.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

#: A piece keeps its size when it leaves at most this share of its place empty.
MAX_GAP = 0.01
#: Pieces of so high a class are small enough to keep their size in any case.
SMALL_CLASS = 32

# The published pattern that splits text before byte pairs are merged.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"


@functools.lru_cache(maxsize=2)
def byte_pair_encoder(path: str):
    """The encoder of a rank file (a token in base 64 and its id per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def shares(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cuts ``length`` tokens into pieces, each with its class."""
    while length >= capacity:
        yield 1, capacity
        length -= capacity
    while length:
        fitting = capacity // length
        if fitting >= SMALL_CLASS or capacity // fitting - length <= MAX_GAP * length:
            yield fitting, length
            return
        head = capacity // (fitting + 1)
        yield fitting + 1, head
        length -= head


class Packer:
    """Packs the documents of one partition; ``first_sequence`` numbers its sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, tokens in pieces:
            yield doc_id, start, doc_tokens, self.next_sequence, offset, tokens.tobytes()
            offset += len(tokens)
        self.next_sequence += 1

    def add(self, doc_id: int | None, tokens: np.ndarray) -> Iterator[tuple]:
        """The pieces of all sequences that this document completes."""
        start = 0
        for fitting, length in shares(len(tokens), self.capacity):
            waiting = self.open.setdefault(fitting, [])
            waiting.append((doc_id, start, len(tokens), tokens[start : start + length]))
            start += length
            if len(waiting) == fitting:
                yield from self._close(self.open.pop(fitting))

    def finish(self) -> Iterator[tuple]:
        """The pieces still waiting.  The last sequences hold powers of two, without padding."""
        waiting = [piece for fitting in sorted(self.open) for piece in self.open[fitting]]
        left = sum(len(piece[3]) for piece in waiting)
        filling: list[tuple] = []
        room = 0
        for doc_id, start, doc_tokens, tokens in waiting:
            while len(tokens):
                room = room or (self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1))
                part, tokens = tokens[:room], tokens[room:]
                filling.append((doc_id, start, doc_tokens, part))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield from self._close(filling)
                    filling = []


def _in_batches(rows: Iterator[tuple], tokens_at_once: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.int64()] * 5 + [pa.binary()]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[5]) // 4 + 16
        if size >= tokens_at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenizes whole texts, ends each with ``END_OF_DOCUMENT`` and packs them into sequences.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and ``tokens``
    (32-bit little-endian ids).  Every token lies in one piece and every sequence is filled
    from 0 without gaps.  A null or empty text is the end token alone; rows with equal or
    null ids are packed like any others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(ranks_path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode_to_numpy(text.as_py() or "", disallowed_special=())
                    yield from packer.add(doc_id, np.append(ids, END_OF_DOCUMENT).astype("<u4"))
            yield from packer.finish()

        yield from _in_batches(pieces())

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its checksum."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), ranks)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
