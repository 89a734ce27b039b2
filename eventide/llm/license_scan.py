"""License notices in documents, found by voting on diagonals.

Every pair of neighbouring words of a document is hashed and joined to the same pairs of
the license templates.  A hit at document word ``p`` and template word ``t`` votes for the
diagonal ``p - t``, the word at which the template would start.  A notice that was copied
word for word puts all its votes on one diagonal; an inserted or missing word moves the
rest of them to a neighbouring one, so neighbouring diagonals are merged.  A span is
reported when it covers enough of its template.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.documents import wrapped
from eventide.sources.tables import read_table


class Template(NamedTuple):
    """``text`` in lower case; words may shift by ``max_shift`` where the copy was edited."""

    label: str
    text: str
    min_cover: float = 0.75
    max_shift: int = 2


# Phrases that count only when their words stand consecutively.
PHRASES = (
    Template("cc-by", "cc by", 1.0, 0),
    Template("gpl", "general public license", 1.0, 0),
    Template("reserved", "all rights reserved", 1.0, 0),
)

# The opening sentences of common license notices, which are often edited or re-wrapped.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
)


def license_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    between = "".join(c for c in map(chr, range(128)) if not c.isalnum())
    spaced = F.translate(text, string.ascii_uppercase + between, string.ascii_lowercase + " " * len(between))
    return F.array_remove(F.split(spaced, " +"), "")


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row per pair of neighbouring words in the templates."""
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        if not 2 <= len(words) <= 64:
            raise ValueError(f"a template needs 2 to 64 words: {template.text!r}")
        rows += [
            (number, at, first, second, len(words) - 1, template.min_cover, template.max_shift)
            for at, (first, second) in enumerate(zip(words, words[1:]))
        ]
    pairs = spark.createDataFrame(
        rows,
        "template int, template_at int, first string, second string, n_pairs int, min_cover double, max_shift int",
    )
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def find_license_spans(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """License spans of every document, and one row without a template per document.

    Returns ``row_id`` (one per input row, so repeated and null ids stay apart),
    ``doc_id``, ``n_words``, ``template`` (index in ``templates``), ``start`` (first word,
    from 0) and ``cover`` (share of the template's word pairs found).  The row without a
    template carries ``n_words``; a null or empty text has 0 words.
    """
    words = wrapped(docs, ["doc_id"]).select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        license_words(F.col("text")).alias("words"),
    )
    # The last element is null: it matches no template and stands for the document.
    pairs = words.select(
        "*",
        F.posexplode(
            F.expr(
                "concat(transform(slice(words, 1, greatest(size(words) - 1, 0)),"
                " (word, i) -> xxhash64(word, words[i + 1])), array(cast(null as bigint)))"
            )
        ).alias("at", "pair"),
    )
    matched = pairs.join(F.broadcast(_template_pairs(docs.sparkSession, templates)), "pair", "left")
    same_words = F.expr("get(words, at) = first and get(words, at + 1) = second")
    votes = (
        matched.where(F.col("pair").isNull() | same_words)
        .select(
            "row_id", "doc_id", "template", "n_pairs", "min_cover", "max_shift", "at",
            F.when(F.col("pair").isNull(), F.size("words")).alias("n_words"),
            (F.col("at") - F.col("template_at")).alias("diagonal"),
            F.expr("shiftleft(1L, template_at)").alias("found"),
        )
        .repartition("row_id")
    )
    keys = ["row_id", "doc_id", "template", "n_pairs", "min_cover", "max_shift"]
    diagonals = votes.groupBy(*keys, "diagonal").agg(
        F.expr("bit_or(found)").alias("found"), F.min("at").alias("start"), F.max("n_words").alias("n_words")
    )
    along = Window.partitionBy("row_id", "template").orderBy("diagonal")
    starts_span = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("max_shift"), F.lit(True))
    return (
        diagonals.withColumn("starts_span", starts_span.cast("int"))
        .withColumn("span", F.sum("starts_span").over(along))
        .groupBy(*keys, "span")
        .agg(
            (F.bit_count(F.expr("bit_or(found)")) / F.col("n_pairs")).alias("cover"),
            F.min("start").alias("start"),
            F.max("n_words").alias("n_words"),
        )
        .where("template is null or cover >= min_cover")
        .select("row_id", "doc_id", "n_words", "template", "start", "cover")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where license phrases stand and which licenses its notices name.

    ``score`` is the largest share of a template that was found, 0 without any.
    """
    templates = PHRASES + NOTICES
    spans = find_license_spans(read_table(spark, data_dir, "documents"), templates)
    is_phrase = F.col("template") < len(PHRASES)
    label = F.get(F.array(*[F.lit(t.label) for t in templates]), F.col("template"))
    joined = lambda which: F.array_join(F.sort_array(F.collect_set(which)), ",")
    return (
        spans.groupBy("row_id", "doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count_if(is_phrase).alias("n_base"),
            F.min(F.when(is_phrase, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(is_phrase, F.col("start"))).cast("long").alias("last_word"),
            joined(F.when(is_phrase, label)).alias("base_labels"),
            joined(label).alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
        .drop("row_id")
    )
