"""A quality filter that compares documents with trusted text of their language.

For every language, an interpolated modified Kneser-Ney model of four characters in a row is
trained on trusted documents.  A document whose perplexity exceeds nearly all trusted documents
of its language is rejected.  One trusted document in five is not learned from, so the limit
also holds for text that the model has not seen.

Characters are those of any script; only case and the value of digits don't count.  All runs
are counted and smoothed in tables that grow with the text and stay distributed.  Workers hold
the chances of a bounded number of frequent runs, and all others meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.documents import wrapped
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

ORDER = 4

TRUSTED_QUANTILE = 0.999

#: One in so many trusted documents is kept out of the training.
HELD_OUT = 5

#: Shorter texts say too little about their quality and are kept.
MIN_CHARACTERS = 200

#: Workers hold the chances of at most so many runs, the most frequent ones.
FREQUENT_RUNS = 1 << 18

#: Texts are cut into runs in slices of about so many bytes.
BYTES_AT_ONCE = 1_000_000

_COUNTS = "lang string, run string, n bigint, uses bigint"
_PARTIAL = "row_id bigint, doc_id bigint, lang string, n_characters bigint, n_runs bigint, log2_p double, rare array<string>"


def character_runs(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every character of ``texts`` with the three before it; line ends precede each text.

    Returns the distinct runs, and for each character the place of its run and its text.
    """
    texts = [text.lower() for text in texts]
    before = "\n" * (ORDER - 1)
    codes = np.frombuffer("".join(before + text for text in texts).encode("utf-32-le"), np.uint32).copy()
    codes[(codes >= ord("0")) & (codes <= ord("9"))] = ord("0")
    codes[codes == 0] = ord(" ")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths)
    begins = np.arange(len(owner)) + owner * (ORDER - 1)
    # Characters are numbered by the alphabet of these texts, so that a run fits into one number.
    is_used = np.zeros(0x110000, bool)
    is_used[codes] = True
    letters = (np.cumsum(is_used) - 1)[codes]
    n_letters = int(is_used.sum())
    runs, n_runs = letters[begins], n_letters
    for i in range(1, ORDER):
        if n_runs > 2**62 // n_letters:
            known, runs = np.unique(runs, return_inverse=True)
            n_runs = len(known)
        runs = runs * n_letters + letters[begins + i]
        n_runs *= n_letters
    _, first, place = np.unique(runs, return_index=True, return_inverse=True)
    distinct = np.ascontiguousarray(codes[begins[first][:, None] + np.arange(ORDER)])
    return distinct.view(f"<U{ORDER}").ravel(), place, owner


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray]]:
    """The rows of a batch by language, in slices of about ``BYTES_AT_ONCE``."""
    rows: dict[str | None, list[int]] = {}
    for i, lang in enumerate(batch.column("lang").to_pylist()):
        rows.setdefault(lang, []).append(i)
    sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
    for lang, own in rows.items():
        part = np.cumsum(sizes[own]) // BYTES_AT_ONCE
        for some in np.split(np.array(own), np.flatnonzero(np.diff(part)) + 1):
            yield lang, some


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_learned = batch.column("is_learned").to_numpy(zero_copy_only=False)
        for lang, rows in _slices(batch):
            runs, place, owner = character_runs(batch.column("text").take(pa.array(rows)).to_pylist())
            n = np.bincount(place, is_learned[rows][owner], len(runs)).astype(np.int64)
            columns = [pa.array([lang] * len(runs), pa.string()), pa.array(runs.tolist(), pa.string()), pa.array(n)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.bincount(place, minlength=len(runs)))], ["lang", "run", "n", "uses"])


def _discounts(counts: DataFrame) -> DataFrame:
    """What is taken from runs seen once, twice and more often (``taken``), and the number of runs, per language."""
    ones, twos, threes, fours = (F.greatest(F.count_if(F.col("n") == k), F.lit(1)) for k in (1, 2, 3, 4))
    rate = ones / (ones + 2 * twos)
    shares = [(1 - 2 * rate * twos / ones, 0.95), (2 - 3 * rate * threes / twos, 1.9), (3 - 4 * rate * fours / threes, 2.8)]
    taken = F.array(*[F.least(F.greatest(share, F.lit(0.05)), F.lit(most)) for share, most in shares])
    return counts.groupBy("lang").agg(taken.alias("taken"), F.count(F.lit(1)).alias("n_runs"))


def kneser_ney(counts: DataFrame, folder: str) -> DataFrame:
    """``lang, run, chance``: the probability of each run's last character after those before it.

    ``counts`` are distinct runs of ``ORDER`` characters (``lang, run, n``).  Runs with ``n`` = 0
    are not learned from, but get a probability.  Shorter runs count in how many different
    contexts they occur.
    """
    levels = {ORDER: counts.select("lang", "run", "n")}
    for size in range(ORDER - 1, 0, -1):
        ends = levels[size + 1].groupBy("lang", F.substring("run", 2, size).alias("run")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels[size] = write_table(ends, f"{folder}/runs-of-{size}")
    chances = None
    for size in range(1, ORDER + 1):
        context = Window.partitionBy("lang", F.substring("run", 1, size - 1))
        rows = levels[size].join(F.broadcast(_discounts(levels[size])), "lang")
        rows = rows.withColumn("taken", F.when(F.col("n") > 0, F.get("taken", F.least("n", F.lit(3)) - 1)).otherwise(0.0))
        rows = rows.withColumns({"total": F.sum("n").over(context), "rest": F.sum("taken").over(context)})
        if chances is None:
            rows = rows.withColumn("shorter", 1 / F.col("n_runs"))
        else:
            shorter = chances.select("lang", F.col("run").alias("end"), F.col("chance").alias("shorter"))
            rows = rows.withColumn("end", F.substring("run", 2, size - 1)).join(shorter, ["lang", "end"])
        seen = (F.col("n") - F.col("taken") + F.col("rest") * F.col("shorter")) / F.col("total")
        chances = rows.select("lang", "run", F.when(F.col("total") > 0, seen).otherwise(F.col("shorter")).alias("chance"))
    return chances


def run_chances(docs: DataFrame, trusted: DataFrame, folder: str) -> DataFrame:
    """``lang, run, uses, log2_p`` for all runs of ``docs`` (``doc_id, lang, text``), learned from trusted ones."""
    # Rows without an id are never trusted. They have a number instead, which spreads them.
    number = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(0)
    known = trusted.distinct().select("doc_id", F.lit(0).cast("bigint").alias("number"), F.lit(True).alias("is_trusted"))
    marked = docs.withColumn("number", number).join(known.hint("merge"), ["doc_id", "number"], "left")
    is_learned = F.coalesce(F.col("is_trusted") & (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT != 0), F.lit(False))
    counted = marked.select("lang", "text", is_learned.alias("is_learned")).mapInArrow(_count_runs, _COUNTS)
    counts = write_table(counted.groupBy("lang", "run").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), f"{folder}/runs")
    chances = kneser_ney(counts, folder).join(counts, ["lang", "run"])
    return write_table(chances.select("lang", "run", "uses", F.log2("chance").alias("log2_p")), f"{folder}/chances")


def _perplexities(rows: DataFrame, chances: DataFrame, folder: str) -> DataFrame:
    """``doc_id, lang, n_characters, perplexity`` for every row."""
    frequent = chances.orderBy(F.desc("uses"), "lang", "run").limit(FREQUENT_RUNS).select("lang", "run", "log2_p").toArrow()
    held = rows.sparkSession.sparkContext.broadcast(frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[str, float]] = {}
        for lang, run, log2_p in zip(*(column.to_pylist() for column in held.value.columns)):
            known.setdefault(lang, {})[run] = log2_p
        for batch in batches:
            for lang, own in _slices(batch):
                some = batch.take(pa.array(own))
                sizes = pc.binary_length(some.column("text")).cast(pa.int64())
                n_runs, log2_p, rare, ends = np.zeros(len(own), np.int64), np.zeros(len(own)), [], np.zeros(len(own) + 1, np.int32)
                if lang is not None:
                    runs, place, owner = character_runs(some.column("text").to_pylist())
                    of_lang = known.get(lang, {})
                    values = np.array([of_lang.get(run, np.nan) for run in runs.tolist()], float)[place]
                    is_rare = np.isnan(values)
                    n_runs = np.bincount(owner, minlength=len(own))
                    log2_p = np.bincount(owner, np.where(is_rare, 0.0, values), len(own))
                    rare = runs[place[is_rare]].tolist()
                    ends[1:] = np.cumsum(np.bincount(owner[is_rare], minlength=len(own)))
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rare, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:3], sizes, pa.array(n_runs), pa.array(log2_p), lists], [field.split()[0] for field in _PARTIAL.split(", ")]
                )

    numbered = rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "lang", "text")
    partial = write_table(numbered.mapInArrow(score, _PARTIAL), f"{folder}/partial")
    rare = partial.select("row_id", "lang", F.explode("rare").alias("run")).join(chances, ["lang", "run"])
    others = rare.groupBy("row_id").agg(F.sum("log2_p").alias("rare_log2_p"))
    total = F.col("log2_p") + F.coalesce("rare_log2_p", F.lit(0.0))
    # A text of which no run is known has no model.
    perplexity = F.when(F.col("n_runs") > 0, F.pow(F.lit(2.0), -total / F.col("n_runs")))
    return partial.join(others, "row_id", "left").select("doc_id", "lang", "n_characters", perplexity.alias("perplexity"))


def filter_by_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row with its perplexity per character under the model of its language.

    Documents labelled of good quality and not toxic are trusted.  Those without a language,
    or of one without trusted text, have no perplexity and are kept, as are short texts.
    Ids may repeat or be missing; rows without one are judged, but never trusted.
    Returns ``doc_id, lang, n_characters`` (bytes), ``perplexity, threshold, kept``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "perplexity")
    rows = wrapped(docs, ["lang"]).select("doc_id", F.col("document.lang").alias("lang"), "text")
    # The labels grow with the documents, so they are merged with them at every size, not broadcast.
    trusted = labels.where("quality = 1 and toxic = 0").select("doc_id").hint("merge")
    chances = run_chances(rows.where("lang is not null"), trusted, folder)
    scored = write_table(_perplexities(rows, chances, folder), f"{folder}/scored")
    limits = (
        scored.where(F.col("n_characters") >= MIN_CHARACTERS)
        .join(trusted, "doc_id", "left_semi")
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", TRUSTED_QUANTILE, 10_000).alias("threshold"))
    )
    rejected = (F.col("n_characters") >= MIN_CHARACTERS) & (F.col("perplexity") > F.col("threshold"))
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang", "n_characters", "perplexity", "threshold", (~F.coalesce(rejected, F.lit(False))).alias("kept")
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its perplexity, the threshold of its language and the verdict."""
    labels = spark.read.schema("doc_id bigint, quality int, toxic int").parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return filter_by_perplexity(read_table(spark, data_dir, "documents"), labels)
