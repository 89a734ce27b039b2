"""Ranked search against a score of every document for every query."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from eventide.llm import lexical_search
from eventide.llm.lexical_search import search_documents

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def searched_plainly(rows: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    docs = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in rows]
    docs = [(doc_id, held, sum(held.values())) for doc_id, held in docs if held]
    total = sum(length for *_, length in docs)
    holders = Counter(term for _, held, _ in docs for term in held)
    result = []
    for item_id, text in queries:
        ranked = []
        for doc_id, held, length in docs:
            size = 75 + 25 * length * len(docs) // total
            score = 0
            for term in terms(text):
                weight = int(1000 * math.log((2 * len(docs) + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 12 * size))
            if score:
                ranked.append((-score, doc_id is not None, doc_id or 0, doc_id))
        result += [(item_id, rank, hit[3], -hit[0]) for rank, hit in enumerate(sorted(ranked)[:top], 1)]
    return result


def by_rank(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1], str(row[2])))


def test_equals_scores_of_all_documents(spark, odd_docs, odd_rows):
    queries = [(1, odd_rows[3][1]), (2, "clock CLOCK river, é 中"), (None, "boats"), (4, None), (5, "nowhere"), (6, "und der hill")]
    found = search_documents(odd_docs, spark.createDataFrame(queries, "item_id long, text string"), top=4)
    assert by_rank(found.collect()) == by_rank(searched_plainly(odd_rows, queries, 4))


@pytest.mark.parametrize("entries", [200, 1 << 22])
def test_common_words_create_no_documents(spark, monkeypatch, entries):
    """Word counts fall off as in real text, so most documents are never scored in full."""
    monkeypatch.setattr(lexical_search, "ENTRIES_PER_BLOCK", entries)
    draw = random.Random(5)
    word = lambda: f"w{int(draw.paretovariate(0.7)) % 3000}"
    rows = [(i, " ".join(word() for _ in range(draw.randrange(1, 60)))) for i in range(1500)]
    rows += [(i + 5000, rows[7][1]) for i in range(40)]
    queries = [(i, " ".join(word() for _ in range(30))) for i in range(20)] + [(99, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = search_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), top=10, query_chars=500)
    assert by_rank(found.collect()) == by_rank(searched_plainly(rows, queries, 10))


def test_empty_tables(spark, no_docs, odd_docs):
    one = spark.createDataFrame([(1, "clock")], "item_id long, text string")
    assert search_documents(no_docs, one).collect() == []
    assert search_documents(odd_docs, one.where("item_id < 0")).collect() == []
