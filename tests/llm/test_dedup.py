"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, mark_exact_duplicates
from eventide.llm.near_dedup import drop_near_duplicates, group_near_duplicates, similar_links
from tests.compare import diff, duckdb_connection


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates_match_sql(spark, small_dir):
    assert diff(exact_duplicates(spark, small_dir), duckdb_connection(small_dir), EXACT_DUPLICATES_SQL) is None


def test_one_row_of_each_equal_text_is_kept(odd_docs, odd_rows):
    for filter_words in (1 << 20, 1):
        marked = mark_exact_duplicates(odd_docs, filter_words=filter_words).collect()
        assert len(marked) == len(odd_rows)
        kept = [r for r in marked if r["kept"]]
        assert len(kept) == len({_lower(r[1]) for r in odd_rows})
        assert sorted(_lower(r.document.text) for r in kept) == sorted({_lower(r[1]) for r in odd_rows})
        assert {r.keep_id for r in marked if r.document.text in (None, "")} == {201}


def _shingles(text):
    words = _lower(text).split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) >= 4 else {tuple(words)} - {()}


def _groups(texts):
    """Per text, the first text that links of similar shingle sets lead to."""
    group, sets = list(range(len(texts))), [_shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(30, 200))
        for _ in range(rng.randrange(1, 9)):
            copy = [rng.choice(words) if rng.random() < 0.03 else w for w in base]
            texts.append(" ".join(copy))
    rows = [(i, i, text) for i, text in enumerate(texts)]
    group = _groups(texts)
    got = group_near_duplicates(spark.createDataFrame(rows, "row_id long, doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(_shingles(texts[i])), group[i], group[i] == i) for i in range(len(rows))
    }


def test_one_row_of_each_near_duplicate_is_kept(odd_docs, odd_rows, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(set(_groups([r[1] for r in odd_rows])))
    assert kept.where("text is null or text rlike '^[ \\n\\t]*$'").count() == 4
    assert drop_near_duplicates(no_docs).count() == 0


def test_blocks_of_a_cluster_are_compared_across():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 5, 500, 503)]
    assert len(similar_links([1, 2, 3, 4], [False] * 4, sets)) == 2
    assert similar_links([1, 2, 3, 4], [False, True, False, False], sets) == [(1, 2)]


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    groups = found.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(r.n for r in groups.collect()) == [30, 61]
