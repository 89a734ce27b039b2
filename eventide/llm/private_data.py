"""Personal data and secrets in documents: find their spans, and redact them.

E-mail addresses, IP addresses, card numbers and phone numbers have checkable formats:
a match that passes its check (number ranges, digit counts, check digit) is a span.

Passwords and access keys have no format of their own.  Two generous patterns propose
candidates, which may overlap: values that follow a word such as ``password``, and any
long mix of letters and digits.  Gradient-boosted trees score each candidate from its
characters and from the words before it, and a threshold calibrated on held-out examples
selects the spans.  The trees learn from all candidates of the corpus itself that are labelled
because the text around them leaves no doubt, and from a few generated examples.  Only these tell
passwords without digits from ordinary words after ``password:``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.documents import join_few, with_row_key, wrapped
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

#: The order in which kinds are listed.
CHECKED_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

#: A generated example counts like one in so many labelled candidates of the corpus, at least once.
CORPUS_SHARE = 20_000
MIN_PRECISION = 0.98

_CUE = "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"

# Possessive repeats and "not inside a run" keep matching linear on texts without blanks.
# \G lets a match start right after the one before it.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "cued": _CUE + r"\x20?[=:]\x20?[\x22']?[^\s\x22']{6,}+",
    "mixed": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
}

#: What a text must contain before its pattern is tried.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "cued": "[=:]", "mixed": "[0-9]"}

#: Ordinary words that follow a cue without being a secret, and make up passphrases.
_PLAIN_WORDS = (
    "required", "expired", "incorrect", "protected", "missing", "invalid", "forgotten", "changed", "optional", "unknown",
    "disabled", "enabled", "hidden", "ingredient", "meeting", "garden", "letter", "strength", "policy", "manager",
)

_FEATURES = ("size", "digits", "capitals", "switches", "vowels", "joints", "after_cue")


def _is_valid(kind: str, match: str) -> Column:
    digits = f"regexp_replace({match}, '[^0-9]', '')"
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "ltrim('0', part)"
        return F.expr(
            rf"forall(split({match}, '\\.'), part -> length({part}) < 3 or (length({part}) = 3 and {part} <= '255'))"
        )
    if kind == "phone":
        return F.expr(f"length({digits}) between 9 and 15")
    # Luhn: from the right, every second digit counts double, and 9 less when above 9.
    doubled = "cast(substr('0246813579', digit + 1, 1) as int)"
    total = (
        f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> struct(cast(c as int) as digit, i % 2 = 1 as second)),"
        f" 0, (total, d) -> total + if(d.second, {doubled.replace('digit', 'd.digit')}, d.digit))"
    )
    return F.expr(f"if(length({digits}) between 13 and 19, {total} % 10 = 0, false)")


def _matches(rows: DataFrame) -> DataFrame:
    """One row per pattern match with its place, and one row with a null ``kind`` per document."""
    found = []
    for kind, pattern in _PATTERNS.items():
        tried = F.when(F.col("text").rlike(_NEEDS[kind]), F.col("text")).otherwise("")
        found.append(
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(tried, F.lit(pattern), F.lit(0)).alias("matches"),
                F.split(tried, pattern, -1).alias("between"),
            )
        )
    document = F.struct(
        F.lit(None).cast("string").alias("kind"), F.array(F.lit("")).alias("matches"), F.array(F.lit("")).alias("between")
    )
    others = [name for name in rows.columns if name != "text"]
    each = (
        rows.select(*others, F.explode(F.array(document, *found)).alias("found"))
        .select(*others, "found.*")
        .select(*others, "kind", "between", F.posexplode("matches").alias("i", "match"))
        .select(*others, "kind", "i", "match", F.get("between", F.col("i")).alias("before"))
    )
    each = each.withColumn("moves", F.length("before") + F.length("match")).withColumn("before", F.expr("right(before, 24)"))
    so_far = Window.partitionBy("row_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return each.withColumn("end", F.sum("moves").over(so_far)).withColumn("start", F.col("end") - F.length("match"))


def _with_features(candidates: DataFrame) -> DataFrame:
    """Adds what the trees see of ``value`` and of the text ``before`` it."""
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / F.greatest(F.length("value"), F.lit(1))
    return (
        candidates.withColumn("size", F.length("value").cast("double"))
        .withColumn("digits", share("[0-9]"))
        .withColumn("capitals", share("[A-Z]"))
        .withColumn("switches", share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))
        .withColumn("vowels", share("[AEIOUaeiou]"))
        .withColumn("joints", share("[^A-Za-z0-9]"))
        .withColumn("after_cue", F.col("before").rlike(_CUE + r"\W{0,4}$").cast("double"))
    )


def _generated_examples(spark: SparkSession) -> DataFrame:
    """Keys of random characters, long names and numbers that are no keys, and both kinds after a cue."""
    noise = F.sha2(F.col("id").cast("string"), 256)
    values = {
        1.0: [F.substring(noise, 1, 40), F.substring(noise, 1, 18), F.upper(F.expr("translate(substr(hex(id * 7919), 1, 4) || left(sha2(cast(id as string), 256), 16), '01', 'GK')"))],
        0.0: [F.translate(F.substring(noise, 1, 24), "0123456789", "aeiouaeiou"), F.concat(F.lit("chapter-section-"), "id"), F.repeat(F.col("id").cast("string"), 9)],
    }
    word = lambda step: F.get(F.array(*map(F.lit, _PLAIN_WORDS)), F.expr(f"cast((id * {step} + id div 20) % {len(_PLAIN_WORDS)} as int)"))
    letters = lambda others: F.substring(F.translate(noise, "0123456789abcdef", others), 1, F.expr("cast(10 + id % 9 as int)"))
    after_cue = {
        1.0: [*values[1.0], F.concat_ws("-", word(1), word(3), word(7)), F.concat_ws("_", word(3), word(9)), letters("qwrtzpsdfghjklxv"), letters("QwRtaPsDeGhJkLxV")],
        0.0: [word(1), F.initcap(word(3)), F.upper(word(7))],
    }
    kinds = [
        F.struct(F.lit(label).alias("label"), value.alias("value"), F.lit(before).alias("before"))
        for before, groups in (("", values), ("password: ", after_cue))
        for label, group in groups.items()
        for value in group
    ]
    return spark.range(100, 200).select(F.explode(F.array(*kinds)).alias("example")).select("example.*")


def _training_examples(candidates: DataFrame) -> DataFrame:
    """``label, *features, weight, held_out``: all labelled candidates and the generated examples.

    Candidates that look the same to the trees are one row with their number as its weight.
    """
    labelled = candidates.where("label is not null").groupBy("label", *_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    labelled = write_table(labelled.sortWithinPartitions("label", *_FEATURES), new_run_dir(candidates.sparkSession, "labelled"))
    total = labelled.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    generated = _with_features(_generated_examples(candidates.sparkSession)).select("label", *_FEATURES)
    examples = labelled.unionByName(generated.withColumn("weight", F.lit(max(1.0, total / CORPUS_SHARE))))
    return examples.withColumn("held_out", F.pmod(F.xxhash64(*_FEATURES), F.lit(5)) == 0)


def _scored(candidates: DataFrame, folder: str) -> DataFrame:
    """``candidates`` with ``chosen``: whether the trees take the value for a secret."""
    spark = candidates.sparkSession
    sure = (
        F.when(F.col("after_cue").cast("boolean") & (F.col("digits") > 0), 1.0)
        .when(~F.col("after_cue").cast("boolean") & F.col("digits").isin(0.0, 1.0), 0.0)
    )
    examples = write_table(_training_examples(candidates.withColumn("label", sure)), f"{folder}/examples")
    assembled = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    examples = assembled.transform(examples)
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=11, weightCol="weight").fit(examples.where("not held_out"))
    chance = vector_to_array("probability")[1]

    # The lowest threshold at which enough of the chosen held-out examples are secrets.
    steps = (
        trees.transform(examples.where("held_out"))
        .groupBy(F.floor(chance * 20).alias("step"))
        .agg(F.sum(F.col("label") * F.col("weight")).alias("secrets"), F.sum("weight").alias("examples"))
        .orderBy(F.desc("step"))
        .collect()
    )
    threshold, secrets, seen = 0.95, 0.0, 0
    for step in steps:
        secrets, seen = secrets + step["secrets"], seen + step["examples"]
        if secrets >= MIN_PRECISION * seen:
            threshold = max(0.5, step["step"] / 20)
    scored = trees.transform(assembled.transform(candidates)).withColumn("chance", chance)
    return scored.withColumn("chosen", F.col("chance") >= threshold)


def find_private_spans(rows: DataFrame) -> DataFrame:
    """The private spans of each row of ``rows``, which has ``row_id``, ``text`` and other columns.

    Returns the other columns, ``row_id``, ``kind``, ``start`` and ``end`` (code points, the
    end exclusive), and one row with a null ``kind`` for every input row, so that rows
    without a span stay.  Spans of different kinds can overlap; a secret overlaps neither
    another secret nor a span of a checked kind.
    """
    folder = new_run_dir(rows.sparkSession, "private-data")
    others = [name for name in rows.columns if name != "text"]
    matches = write_table(_matches(rows), f"{folder}/matches")

    valid = F.lit(False)
    for kind in CHECKED_KINDS:
        valid = F.when(F.col("kind") == kind, _is_valid(kind, "match")).otherwise(valid)
    checked = matches.where(F.col("kind").isNull() | valid).select(*others, "kind", "start", "end")

    # A value after a cue ends before closing punctuation; the cue belongs to its context.
    value = F.when(
        F.col("kind") == "cued", F.regexp_replace("match", "^" + _CUE + r"\x20?[=:]\x20?[\x22']?", "")
    ).otherwise(F.col("match"))
    cut = F.regexp_replace("value", r"[.,;:!?)]+$", "")
    proposed = (
        matches.where(F.col("kind").isin("cued", "mixed"))
        .withColumn("value", value)
        .withColumn("before", F.when(F.col("kind") == "cued", F.expr("left(match, length(match) - length(value))")).otherwise(F.col("before")))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("value", cut)
        .withColumn("end", F.col("start") + F.length("value"))
        .where(F.length("value") >= 6)
    )
    secrets = _scored(_with_features(proposed), folder).where("chosen")
    secrets = secrets.select(*others, F.lit(SECRET).alias("kind"), "start", "end", "chance")

    # Of overlapping spans, those of checked kinds go first, then the likeliest secret.
    spans = checked.where("kind is not null").withColumn("chance", F.lit(2.0)).unionByName(secrets)
    by_place = Window.partitionBy("row_id").orderBy("start", "end")
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    clusters = spans.withColumn("opens", (F.coalesce(F.col("start") >= reach, F.lit(True))).cast("int")).withColumn(
        "cluster", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    )
    best = Window.partitionBy("row_id", "cluster").orderBy(F.desc("chance"), "start", F.desc("end"))
    kept = clusters.withColumn("rank", F.row_number().over(best)).where((F.col("kind") != SECRET) | (F.col("rank") == 1))
    return kept.select(*others, "kind", "start", "end").unionByName(checked.where("kind is null"))


def redact_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every private span replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one, named for the first.  All rows and columns stay; rows
    without a span, null and empty texts included, are unchanged.
    """
    keyed, key = with_row_key(docs)
    rows = keyed.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"), F.col(key).alias("row_id"))
    texts = rows.select("row_id", F.coalesce(F.col(f"document.`{text_col}`"), F.lit("")).alias("text"))
    by_place = Window.partitionBy("row_id").orderBy("start", "end")
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    areas = (
        find_private_spans(texts)
        .where("kind is not null")
        .withColumn("opens", (F.coalesce(F.col("start") >= reach, F.lit(True))).cast("int"))
        .withColumn("area", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row_id", "area")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end")).alias("kind"))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("areas"))
    )
    text = f"document.`{text_col}`"
    pieces = (
        f"concat_ws('', transform(areas, (a, i) -> concat(substring({text}, int(coalesce(get(areas, i - 1).end, 0)) + 1,"
        " int(a.start - coalesce(get(areas, i - 1).end, 0))), '[', a.kind, ']')),"
        f" substring({text}, int(element_at(areas, -1).end) + 1))"
    )
    redacted = F.when(F.col("areas").isNull(), F.col(text)).otherwise(F.expr(pieces))
    columns = [redacted.alias(c) if c == text_col else F.col(f"document.`{c}`").alias(c) for c in docs.columns]
    areas = write_table(areas, new_run_dir(docs.sparkSession, "redacted"))
    return join_few(rows, areas, "row_id", "left").select(columns)


def _listed(kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of the spans of these kinds, by kind as listed, then by place."""
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    spans = F.sort_array(F.collect_list(F.when(order > 0, F.struct(order.alias("o"), "start", "end", "kind"))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of personal data by kind and the list of all spans."""
    docs = wrapped(read_table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "text")
    spans = find_private_spans(docs.withColumn("row_id", F.monotonically_increasing_id()))
    return (
        spans.groupBy("row_id", "doc_id")
        .agg(
            *[F.count_if(F.coalesce(F.col("kind") == kind, F.lit(False))).alias(f"n_{kind}") for kind in CHECKED_KINDS],
            F.sha2(_listed(CHECKED_KINDS), 256).alias("base_sha256"),
            _listed((*CHECKED_KINDS, SECRET)).alias("spans"),
        )
        .drop("row_id")
    )
