"""Round trips of packing, token files and pieces, and the language model's base counts."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np

from eventide.llm.entropy_coding import RangeCoder, scaled_frequencies
from eventide.llm.packing import pack_documents
from eventide.llm.piece_coding import decode_pieces, encode_pieces
from eventide.llm.token_files import read_token_files, write_token_files


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _tokenizer(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_packed_pieces_give_back_every_document(odd_docs, odd_rows, no_docs):
    pieces = pack_documents(odd_docs, _path("byte_bpe_50k.tiktoken")).collect()
    filled, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        filled[piece.sequence_id].append((piece.offset, len(piece.tokens) // 4))
        documents[piece.doc_id].append((piece.start, bytes(piece.tokens)))
    padding = 0
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    total = sum(len(p.tokens) // 4 for p in pieces)
    assert padding <= 0.02 * total
    tokenizer = _tokenizer("byte_bpe_50k.json")
    for doc_id, text, *_ in odd_rows:
        if doc_id not in (None, 5):
            ids = np.frombuffer(b"".join(t for _, t in sorted(documents[doc_id])), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert pack_documents(no_docs, _path("byte_bpe_50k.tiktoken")).count() == 0


def test_range_coder_round_trip_from_any_checkpoint():
    rng = np.random.default_rng(2)
    for size in (0, 1, 1023, 1025, 300_000):
        ids = np.minimum(rng.zipf(1.4, size), 5000).astype(np.uint32)
        coder = RangeCoder(scaled_frequencies(np.bincount(ids, minlength=1)))
        coded = coder.encode(ids)
        assert (coder.decode(coded, size) == ids).all()
        for checkpoint in range(len(coded.places)):
            begin = checkpoint * 128 * min(1024, size)
            assert (coder.decode(coded, size, checkpoint) == ids[begin:]).all()


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs, scratch_dir):
    write_token_files(odd_docs, f"{scratch_dir}/files", _path("word_bpe_49k.json"))
    read = read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    tokenizer = _tokenizer("word_bpe_49k.json")
    expected = sorted((r[0] if r[0] is not None else -1, tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in odd_rows)
    got = [(r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist()) for r in read]
    assert [i for i, _ in got] == [i for i, _ in expected] and sorted(got) == expected
    assert [r.start for r in read] == np.cumsum([0] + [r.n_tokens for r in read[:-1]]).tolist()
    write_token_files(no_docs, f"{scratch_dir}/none", _path("word_bpe_49k.json"))
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_pieces_decode_to_the_same_text(odd_docs, odd_rows):
    model = _path("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(odd_docs, model), model).collect()
    assert Counter((r.doc_id, r.text) for r in decoded) == Counter((r[0], r[1] or "") for r in odd_rows)
