"""License spans, quality rules and private data on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventide.llm.license_scan import NOTICES, PHRASES, find_license_spans
from eventide.llm.perplexity_filter import filter_by_perplexity
from eventide.llm.private_data import _training_examples, _with_features, find_private_spans, redact_private_data
from eventide.llm.quality_rules import apply_quality_rules


def test_license_spans_with_edits(spark, odd_docs, odd_rows, no_docs):
    texts = {
        1: "Code CC-BY, (c) All Rights  Reserved. all rights. reserved",
        2: "licensed under the new Apache License, Version 2.0",
        3: "all rights were reserved",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = find_license_spans(docs, PHRASES + NOTICES).where("template is not null").collect()
    labels = [t.label for t in PHRASES + NOTICES]
    assert sorted((r.doc_id, labels[r.template], r.start) for r in spans) == [
        (1, "cc-by", 1), (1, "reserved", 4), (1, "reserved", 7), (2, "apache-2.0", 0)
    ]
    per_row = find_license_spans(odd_docs, PHRASES).where("template is null")
    assert per_row.count() == len(odd_rows) and find_license_spans(no_docs, PHRASES).count() == 0


def test_quality_rules_count_repeats(spark, odd_docs, odd_rows, no_docs):
    text = "a b c d a b c\nx # y\n\nx # y\n" + " ".join(f"w{i}" for i in range(50))
    row = apply_quality_rules(spark.createDataFrame([(1, text, None)], "doc_id long, text string, lang string")).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (63, 2, 1, 12)
    assert row["kept"] and not row.base_failed
    judged = apply_quality_rules(odd_docs)
    assert judged.count() == len(odd_rows) and judged.where("n_words < 50 and kept").count() == 0
    assert judged.select("document.*").columns == odd_docs.columns
    assert apply_quality_rules(no_docs).count() == 0


def test_quality_rules_reject_unusual_words_and_punctuation(spark):
    # Invented texts: ordinary ones, one of made-up words, and one full of stray punctuation.
    pool = "the river of north and boats to hill is town high days clocks noon old garden bridge winter letter stone".split()
    drawn = random.Random(5)
    texts = [" ".join(drawn.choices(pool, k=200)) + "." for _ in range(60)]
    texts.append(" ".join("".join(drawn.choices("etaoinshrdlu", k=5)) for _ in range(200)) + ".")
    texts.append(" ".join(drawn.choices(pool, k=200)).replace("r ", "r ;").replace("n ", "n -"))
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in apply_quality_rules(docs).where("not kept and not base_failed").collect()) == [60, 61]


# All addresses, numbers and keys here are made up for the test.
PRIVATE = {
    1: ("write to é.ann@mail.example.org, or 10.0.0.256 and 10.0.0.25!", ["email:10:31", "ip:51:60"]),
    2: ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", ["card:5:24"]),
    3: ("call +1 (555) 010-9999 now", ["phone:5:22"]),
    4: ('password=1be5c0de77aa9d12ef and the rest', ["secret:9:27"]),
    5: ("an ordinary sentence about the chapter on passwords", []),
    6: ("password: correct-horse-battery was ours", ["secret:10:31"]),
    7: ("secret=QmXtrWvKpLzd here", ["secret:7:19"]),
    8: ("password: required for every guest", []),
}


def test_private_spans_and_redaction(spark, odd_docs, odd_rows, no_docs):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in PRIVATE.items()], "doc_id long, text string")
    spans = find_private_spans(docs.withColumn("row_id", F.col("doc_id"))).where("kind is not null").collect()
    for number, (_, expected) in PRIVATE.items():
        assert sorted(f"{r.kind}:{r.start}:{r.end}" for r in spans if r.doc_id == number) == expected
    redacted = {r.doc_id: r.text for r in redact_private_data(docs).collect()}
    assert redacted[3] == "call [phone] now" and redacted[5] == PRIVATE[5][0]
    same = redact_private_data(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).count() == 0 and same.count() == len(odd_rows)
    assert redact_private_data(no_docs).count() == 0


def test_secrets_are_learned_from_all_candidates(spark):
    # Invented keys and words, more than are held in one generated example's share.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.sha2(F.col("id").cast("string"), 256)).otherwise(F.lit("ordinary")).alias("value"),
        F.when(F.col("id") % 3 == 0, "password: ").otherwise("").alias("before"),
        (F.col("id") % 3 == 0).cast("double").alias("label"),
    )
    known = _training_examples(_with_features(rows))
    words = known.where("size = 8 and label = 0 and capitals = 0 and digits = 0 and after_cue = 0")
    assert words.agg(F.sum("weight")).first()[0] == 20_000
    assert known.where("size = 64 and after_cue = 1").agg(F.sum("weight")).first()[0] == 10_000


def test_perplexity_separates_noise_from_text(spark, odd_docs, odd_rows):
    noise = spark.createDataFrame([(900, "XQ#7 zz%% " * 60, "en", None, None)], odd_docs.schema)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    judged = filter_by_perplexity(odd_docs.unionByName(noise), labels).collect()
    assert len(judged) == len(odd_rows) + 1
    assert [r.doc_id for r in judged if not r["kept"] and r.lang == "en"] == [900]


def test_a_rare_language_keeps_all_its_trusted_documents(spark):
    # Invented texts of random letters, each with a share of digits of its own; one in 2,000 is Danish.
    letters = "translate(repeat(sha2(cast(id as string), 256), 4), '0123456789', 'etaoinshrd')"
    text = f"concat({letters}, repeat('7 ', cast(id div 2000 as int)))"
    docs = spark.range(60_000).selectExpr("id as doc_id", f"{text} as text", "if(id % 2000 = 0, 'da', 'en') as lang")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    danish = filter_by_perplexity(docs, labels).where("lang = 'da'")
    assert danish.count() == 30 and danish.where("not kept").count() == 0
