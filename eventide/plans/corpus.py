"""Corpus jobs: seeded excerpts and sliding word counts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.layout import spread
from eventide.plans.words import DOCUMENT_CADENCE_START_MS, sliding_word_counts
from eventide.sources.corpus import corpus_excerpts, excerpt_arrivals
from eventide.sources.tables import read_table

EXCERPT_DRAWS = 3
EXCERPT_SEED = 7


def corpus_excerpts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three seeded excerpts of up to 10,000 bytes per corpus document."""
    docs = spread(read_table(spark, data_dir, "corpus_docs"), "doc_id")
    return corpus_excerpts(docs, EXCERPT_DRAWS, EXCERPT_SEED)


def corpus_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s / 5 s word counts over the excerpts, emitted one per 500 ms."""
    excerpts = excerpt_arrivals(
        corpus_excerpts_job(spark, data_dir), EXCERPT_DRAWS, DOCUMENT_CADENCE_START_MS, 500
    )
    return sliding_word_counts(excerpts.select("arrival_ts", "excerpt"), line_col="excerpt")
