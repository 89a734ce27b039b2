"""Seeded corpus excerpts against a brute-force slicing of the UTF-8 bytes."""

from __future__ import annotations

from eventide.sources.corpus import corpus_excerpts


def _docs(spark):
    # Made-up bodies for the test: ASCII, multi-byte text, short, empty and blank.
    bodies = {
        1: "abc " * 4000,
        2: "ßöü漢字 " * 2500,
        3: "tiny",
        4: "",
        5: "   ",
        6: "é" * 6000,
    }
    return spark.createDataFrame(list(bodies.items()), "doc_id long, body string"), bodies


def test_excerpts_follow_the_byte_rules(spark):
    docs, bodies = _docs(spark)
    rows = corpus_excerpts(docs, draws=4, seed=11).collect()
    for r in rows:
        data = bodies[r.doc_id].encode("utf-8")
        assert 0 <= r.byte_offset < 10_000 and r.byte_offset < len(data)
        expected = data[r.byte_offset : r.byte_offset + 10_000].decode("utf-8", errors="replace")
        assert r.excerpt == expected
    per_doc = {}
    for r in rows:
        per_doc[r.doc_id] = per_doc.get(r.doc_id, 0) + 1
    for doc_id, body in bodies.items():
        if len(body.encode("utf-8")) > 10_000:
            assert per_doc[doc_id] == 4
    assert 4 not in per_doc


def test_same_seed_same_rows_other_seed_other_offsets(spark):
    docs, _ = _docs(spark)
    first = sorted(corpus_excerpts(docs, 3, seed=1).collect())
    assert first == sorted(corpus_excerpts(docs, 3, seed=1).collect())
    other = sorted(corpus_excerpts(docs, 3, seed=2).collect())
    assert [r.byte_offset for r in first] != [r.byte_offset for r in other]
