"""Quality rules for documents: repetition counts and divergence from normal text.

Two histograms describe a document: its characters by class, and its words by the
language whose most common words they belong to.  Natural text of one language keeps
both nearly constant, so each is compared with the mean histogram of all documents of the
same language by Jensen-Shannon distance.  Junk (shouted lines, symbol tails, one word
over and over, tables) lies far from the mean, whatever the language.  How far is too far
follows from the distances of all documents of the language.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.documents import WORD, wrapped
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A distance is unusual so many robust standard deviations above its median.
MAX_DEVIATIONS = 5
#: Texts as alike as from one template still differ by chance; a smaller deviation counts as this.
MIN_DEVIATION = 0.005
#: Fewer documents don't show how much distances spread.
MIN_DOCUMENTS_FOR_SPREAD = 20

# The most common words of each language; a word that several languages share is in none.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "that", "is", "for", "with", "this", "was", "from", "are", "be", "on", "it"),
    "de": ("der", "die", "und", "das", "von", "zu", "mit", "den", "ist", "auf", "für", "nicht", "ein", "eine", "dem"),
    "fr": ("le", "les", "et", "des", "du", "est", "que", "dans", "qui", "pour", "au", "par", "sur", "une", "il"),
    "es": ("el", "los", "y", "del", "las", "por", "con", "para", "se", "al", "lo", "como", "más", "su", "una"),
}


def _with_counts(texts: DataFrame) -> DataFrame:
    """Adds the word, line and symbol counts and both histograms to ``text``."""
    letters = "concat_ws('', words)"
    counted = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumn(
        "n_words", F.size("words").cast("long")
    )
    # Each three-word window as one number: its hash above, its first word's position
    # below.  Sorted, equal windows are neighbours; the words themselves then decide.
    counted = counted.withColumn("place", F.expr("shiftleft(1L, cast(ceil(log2(n_words + 1)) as int))"))
    counted = counted.withColumn(
        "windows",
        F.expr(
            "sort_array(transform(slice(words, 1, greatest(cast(n_words as int) - 2, 0)), (word, i) ->"
            " xxhash64(word, words[i + 1], words[i + 2]) div place * place + i))"
        ),
    )
    same = (
        "get(windows, {0}) is not null and get(windows, {0}) - pmod(get(windows, {0}), place) = w - pmod(w, place)"
    )
    counted = counted.withColumn(
        "repeated",
        F.expr(
            f"sort_array(transform(filter(windows, (w, i) -> {same.format('i - 1')} or {same.format('i + 1')}),"
            " w -> pmod(w, place)))"
        ),
    )
    # A window covers three words, or as many as there are up to the next repeated window.
    n_repeat = (
        "aggregate(transform(repeated, (at, i) -> least(3L, coalesce(get(repeated, i + 1) - at, 3L))),"
        " 0L, (total, covered) -> total + covered)"
    )
    common = " ".join(
        f"when word in ({', '.join(repr(w) for w in words)}) then {i}" for i, words in enumerate(COMMON_WORDS.values())
    )
    counted = counted.withColumn("lines", F.expr(r"filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"))
    counted = counted.withColumn("common", F.expr(f"filter(transform(words, word -> case {common} end), c -> c is not null)"))
    symbols = F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long")
    capitals = F.regexp_count("text", F.lit("[A-Z]"))
    marks = F.regexp_count("text", F.lit(r"[!-/:-@\[-`{-~0-9]"))
    counted = counted.select(
        "*",
        F.expr(f"cast(length({letters}) as long)").alias("word_chars"),
        symbols.alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(n_repeat).alias("n_repeat_words"),
        capitals.alias("capitals"),
        marks.alias("marks"),
    )
    n_chars = F.greatest(F.length("text"), F.lit(1))
    by_class = [F.col("capitals"), F.col("marks") - F.col("n_symbols"), F.col("n_symbols"), F.length("text") - F.col("word_chars")]
    by_class.append(F.length("text") - sum(by_class[1:], by_class[0]))
    in_language = [F.expr(f"size(filter(common, c -> c = {i}))") for i in range(len(COMMON_WORDS))]
    in_language.append(F.size("words") - F.size("common"))
    return counted.withColumn("characters", F.array(*[c / n_chars for c in by_class])).withColumn(
        "vocabulary", F.array(*[c / F.greatest(F.size("words"), F.lit(1)) for c in in_language])
    )


def jensen_shannon_distance(p: str, q: str) -> Column:
    """Distance from 0 (equal) to 1 (nothing in common) of two histograms of equal length."""
    part = "case when x > 0 then x * log2(2 * x / (x + y)) else 0D end"
    sides = [
        f"aggregate(zip_with({a}, {b}, (x, y) -> {part}), 0D, (total, v) -> total + v)" for a, b in ((p, q), (q, p))
    ]
    return F.expr(f"sqrt(greatest(0D, ({sides[0]} + {sides[1]}) / 2))")


def _distance_limits(distances: DataFrame) -> DataFrame:
    """``limit_lang, max_character_distance, max_word_distance``: the largest usual distances.

    The spread is the median deviation from the median, which junk hardly moves.  Equal
    ``distances`` count once, so that copies of one text don't narrow it.  A language with
    few documents has the spread of all languages; with few documents in all, there is no limit.
    """
    names = ("character_distance", "word_distance")
    each = write_table(distances.distinct(), new_run_dir(distances.sparkSession, "quality-distances"))
    median = lambda column: F.percentile_approx(column, 0.5, 10_000)
    medians = each.groupBy(F.col("lang").alias("limit_lang")).agg(*[median(name).alias(f"median_{name}") for name in names])
    off = each.join(F.broadcast(medians), F.col("lang").eqNullSafe(F.col("limit_lang")))
    spreads = [median(F.abs(F.col(name) - F.col(f"median_{name}"))).alias(f"spread_{name}") for name in names]
    overall = off.agg(F.count(F.lit(1)).alias("n"), *spreads).first()
    by_lang = off.groupBy("limit_lang").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(f"median_{name}").alias(f"median_{name}") for name in names], *spreads
    )
    limits = []
    for name in names:
        shared = overall[f"spread_{name}"] if overall["n"] >= MIN_DOCUMENTS_FOR_SPREAD else None
        spread = F.when(F.col("n") >= MIN_DOCUMENTS_FOR_SPREAD, F.col(f"spread_{name}")).otherwise(F.lit(shared))
        # Of normally distributed values, the standard deviation is 1.4826 times the median deviation.
        deviation = F.when(spread.isNotNull(), F.greatest(1.4826 * spread, F.lit(MIN_DEVIATION)))
        limits.append((F.col(f"median_{name}") + MAX_DEVIATIONS * deviation).alias(f"max_{name}"))
    return by_lang.select("limit_lang", *limits)


def apply_quality_rules(docs: DataFrame, carry: Sequence[str] | None = None, lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, distances and the verdict ``kept``.

    A document fails the base rules with fewer than 50 words, or when more than half of
    its words lie in three-word windows that occur twice or more.  Others are rejected when
    a histogram lies unusually far from the mean of their language; documents without a
    language are compared with each other.  A null text has no words.

    Returns ``document`` (struct of the ``carry`` columns, by default all), ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``character_distance``, ``word_distance`` and ``kept``.
    """
    names = list(docs.columns if carry is None else carry)
    source = docs.withColumns({"_carried_lang": docs[lang_col]})
    rows = wrapped(source, [*names, "_carried_lang"])
    rows = rows.withColumn("lang", F.col("document._carried_lang"))
    rows = rows.withColumn("document", F.struct(*[F.col(f"document.`{name}`").alias(name) for name in names]))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = write_table(
        _with_counts(rows).select("document", "doc_id", "lang", *counts, "characters", "vocabulary"),
        new_run_dir(docs.sparkSession, "quality-rules"),
    )
    mean = lambda name, size: F.array(*[F.avg(F.col(name)[i]) for i in range(size)])
    long_enough = F.col("n_words") >= MIN_WORDS
    references = (
        counted.where(long_enough)
        .groupBy(F.col("lang").alias("reference_lang"))
        .agg(mean("characters", 5).alias("usual_characters"), mean("vocabulary", len(COMMON_WORDS) + 1).alias("usual_vocabulary"))
    )
    compared = (
        counted.join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
        .withColumn("character_distance", jensen_shannon_distance("characters", "usual_characters"))
        .withColumn("word_distance", jensen_shannon_distance("vocabulary", "usual_vocabulary"))
    )
    limits = _distance_limits(compared.where(long_enough).select("lang", "character_distance", "word_distance"))
    base_failed = ~long_enough | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    too_far = (F.col("character_distance") > F.col("max_character_distance")) | (
        F.col("word_distance") > F.col("max_word_distance")
    )
    return (
        compared.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("limit_lang")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(too_far, F.lit(False)))
        .select("document", "doc_id", *counts, "base_failed", "character_distance", "word_distance", "kept")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repetition counts, its distances from normal text and the verdict."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), carry=["doc_id"]).drop("document")
