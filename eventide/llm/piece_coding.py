"""Encoding and decoding of documents with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once and reports, at every position,
each piece that ends there: the longest, then by its output links the shorter ones.  Each of
them relaxes the best score of the position, so the best segmentation is known at the end.
Characters without a piece are spelled in bytes, so decoding gives back every text.

No piece spans the border between a word and the blank after it.  Words are therefore
segmented one by one, and each distinct word once as long as the worker remembers it.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

BLANK = "\N{LOWER ONE EIGHTH BLOCK}"

#: Distinct words that a worker remembers; beyond it starts anew.
REMEMBERED = 400_000
CHARACTERS_AT_ONCE = 2_000_000

_SPACED_WORD = re.compile(" *[^ ]+| +")


class PieceCoder:
    """Segments texts into the pieces of the model file at ``path`` with the highest total score.

    Byte-pair models store the rank of a piece in place of its log probability.  With
    ``ranked``, Zipf's law turns the rank into one.
    """

    def __init__(self, path: str, ranked: bool = True):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.byte_ids = [0] * 256
        spelled = []
        harmonic = math.log(math.log(model.get_piece_size()) + 1)
        for number in range(model.get_piece_size()):
            piece, score = model.id_to_piece(number), model.get_score(number)
            if model.is_byte(number):
                self.byte_ids[int(piece[3:5], 16)] = number
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number):
                spelled.append(b"")
            else:
                spelled.append(piece.replace(BLANK, " ").encode())
                if ranked:
                    score = -math.log(3 - score) - harmonic
                self.automaton.add_word(piece.replace(BLANK, " "), (len(piece), score, number))
        self.automaton.make_automaton()
        self.byte_score = -math.log(model.get_piece_size()) - harmonic
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_ends = np.cumsum([0] + [len(s) for s in spelled])
        self._forget()

    def segment(self, word: str) -> tuple[list[int], float]:
        """The ids of the best segmentation and its score."""
        best = [0.0] + [-math.inf] * len(word)
        chosen: list[tuple[int, int]] = [(0, 0)] * (len(word) + 1)
        settled = 0

        def spell(until: int) -> None:
            for at in range(settled, until):
                if best[at + 1] == -math.inf:
                    best[at + 1] = best[at] + self.byte_score * len(word[at].encode())
                    chosen[at + 1] = (1, -1)

        for last, (length, score, number) in self.automaton.iter(word):
            if last > settled:
                spell(last)
                settled = last
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1] = total
                chosen[last + 1] = (length, number)
        spell(len(word))
        ids: list[int] = []
        at = len(word)
        while at:
            length, number = chosen[at]
            ids += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= length
        return ids[::-1], best[-1]

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._scores = np.empty(0)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, the number of ids of each text and its score."""
        words: list[str] = []
        word_ends = [0]
        for text in texts:
            # With single blanks only, every word but the first follows a blank, as the first
            # does once the model's leading blank is added.
            plain = text and "  " not in text and text[0] != " " and text[-1] != " "
            words += text.split(" ") if plain else [w[1:] if w[1:2] != " " and len(w) > 1 else w for w in _SPACED_WORD.findall(" " + text)] if text else []
            word_ends.append(len(words))
        if len(self._place) > REMEMBERED:
            self._forget()
        if new := list(set(words).difference(self._place)):
            # A run of blanks stands for itself, any other word for a blank and the word.
            found = [self.segment(word if word[0] == " " else " " + word) for word in new]
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._ids = np.append(self._ids, np.array([i for ids, _ in found for i in ids], np.uint32))
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum([len(ids) for ids, _ in found]))
            self._scores = np.append(self._scores, [score for _, score in found])
        places = np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
        lengths = self._ends[places + 1] - self._ends[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._ends[places] - ends[:-1], lengths) + np.arange(ends[-1])]
        scores = np.concatenate([[0.0], np.cumsum(self._scores[places])])
        return ids, np.diff(ends[word_ends]), np.diff(scores[word_ends])

    def decode(self, ids: np.ndarray) -> str:
        """The text whose encoding is ``ids``."""
        lengths = self._spelled_ends[ids + 1] - self._spelled_ends[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self._spelled_ends[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self._spelled[places].tobytes()[1:].decode()


@functools.lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """The worker's coder for ``path``; it lives on for the worker's next task."""
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_pieces, score, ids`` (32-bit little-endian) of every whole text.

    A null or empty text has no pieces.  Rows with equal or null ids are encoded like others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_path)
        for batch in batches:
            begin = size = 0
            texts: list[str] = []
            for i in range(batch.num_rows):
                texts.append(batch.column(1)[i].as_py() or "")
                size += len(texts[-1])
                if size >= CHARACTERS_AT_ONCE or i == batch.num_rows - 1:
                    ids, counts, scores = coder.encode(texts)
                    raw, ends = ids.astype("<u4").tobytes(), np.cumsum(counts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(begin, len(texts)),
                            pa.array(counts),
                            pa.array(scores),
                            pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends, counts)], pa.binary()),
                        ],
                        ["doc_id", "n_pieces", "score", "ids"],
                    )
                    begin, size, texts = i + 1, 0, []

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_pieces bigint, score double, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds to ``doc_id, n_pieces, score, ids`` the ``text`` that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_path)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(ids.as_py(), "<u4").astype(np.int64)) for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    columns = encoded.select("doc_id", "n_pieces", "score", "ids")
    return columns.mapInArrow(decode, "doc_id bigint, n_pieces bigint, score double, ids binary, text string")


def piece_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, their score and checksum, and the hash of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", "n_pieces", "score", F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256")
    )
