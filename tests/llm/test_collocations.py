"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import collocations
from eventide.llm.collocations import find_collocations

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def counted_plainly(rows: list[tuple], min_count: int, max_words: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, max_words + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        kept = []
        phrases = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        inside = {
            (longer[i : i + size], a)
            for longer, a in phrases.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
        }
        for phrase, a in phrases.items():
            if (phrase, a) not in inside:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * n // (l * r), k) for k, (l, r) in enumerate(cuts))
                kept.append((-score, -a, " ".join(phrase).encode(), *cuts[k], n))
        for rank, (score, a, phrase, l, r, _) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


@pytest.mark.parametrize("tasks", [2, 50])
def test_equals_a_plain_count(spark, odd_docs, odd_rows, tasks):
    """With many tasks, the frequent words count as hot and their phrases are spread."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        found = find_collocations(odd_docs, min_count=5, top=300).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    expected = counted_plainly(odd_rows, 5, 5, 300)
    assert len(expected) > 300
    assert sorted(map(tuple, found)) == expected


def test_breaks_blanks_and_repeats(spark):
    rows = [(1, "A b\tb  B, b b!a b", "xx"), (2, "a B\nb", "xx"), (3, None, "xx"), (4, "É b é b É b", None), (4, "É b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = find_collocations(docs, min_count=2).collect()
    assert sorted(map(tuple, found)) == counted_plainly(rows, 2, 5, 2000)
    assert {row.lang for row in found} == {"xx", "und"}


def test_no_documents(no_docs):
    assert find_collocations(no_docs).collect() == []


def test_only_the_counter_of_a_frequent_pair_is_high(spark):
    """All words are frequent, but only one pair is, so the words of the others needn't travel."""
    rows = [(i, f"w{i % 50} w{i // 50 + 50}, new york", "en") for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = docs.select("lang", F.col("text").cast("binary").alias("text"))
    every_word = np.ones(collocations.SKETCH_SIZE, np.int64)
    high = collocations._high_counters(texts, every_word, n_counters=1 << 20, min_count=40)
    codes = [np.array([zlib.crc32(b"en\t" + word)]) for word in (b"new", b"york")]
    assert [row.place for row in high.collect()] == collocations._pair_places(*codes, 1 << 20).tolist()
    assert [tuple(row)[2:4] for row in find_collocations(docs, min_count=40).collect()] == [("new york", 2500)]


@pytest.mark.parametrize("min_count", [1, 3])
def test_pairs_that_share_counters_are_counted_apart(spark, monkeypatch, min_count):
    monkeypatch.setattr(collocations, "BITS_PER_PAIR", 0)
    monkeypatch.setattr(collocations, "_pair_places", lambda firsts, seconds, n_places: (firsts + seconds) % 7)
    rows = [(i, f"a b{i % 4} c{i % 3}. {i % 5} é", None if i % 2 else "xx") for i in range(60)] + [(0, "", "xx"), (0, " \t", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = find_collocations(docs, min_count=min_count).collect()
    assert sorted(map(tuple, found)) == counted_plainly(rows, min_count, 5, 2000)
