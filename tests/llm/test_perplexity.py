"""The character model: equal to a plain one, and strict about scripts other than Latin."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.llm import perplexity_filter
from eventide.llm.perplexity_filter import ORDER, character_runs, filter_by_perplexity, kneser_ney

# Ordinary words, put together at random for the tests.
RUSSIAN = "и в не на я он что это она этот по но они мы весь который из человек год время рука дело жизнь день слово место город дом вода".split()


def plain_runs(text: str) -> list[str]:
    digits = str.maketrans("123456789", "0" * 9)
    padded = "\n" * (ORDER - 1) + text.lower().translate(digits)
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def plain_kneser_ney(counts: dict[str, int]) -> dict[str, float]:
    """Interpolated modified Kneser-Ney, order by order."""
    levels = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = Counter()
        for run, n in levels[size + 1].items():
            levels[size][run[1:]] += n > 0
    chances = {"": 1 / len(levels[1])}
    for size in range(1, ORDER + 1):
        own = levels[size]
        ones, twos, threes, fours = (max(sum(n == k for n in own.values()), 1) for k in (1, 2, 3, 4))
        rate = ones / (ones + 2 * twos)
        limits = [(1 - 2 * rate * twos / ones, 0.95), (2 - 3 * rate * threes / twos, 1.9), (3 - 4 * rate * fours / threes, 2.8)]
        taken = [0.0] + [min(max(share, 0.05), most) for share, most in limits]
        total, rest = defaultdict(int), defaultdict(float)
        for run, n in own.items():
            total[run[:-1]] += n
            rest[run[:-1]] += taken[min(n, 3)]
        shorter, chances = chances, {}
        for run, n in own.items():
            all_n, below = total[run[:-1]], shorter[run[1:]]
            chances[run] = (n - taken[min(n, 3)] + rest[run[:-1]] * below) / all_n if all_n else below
    return chances


def test_runs_are_those_of_every_character():
    texts = ["Año 2024,\tß\x01", "", "中文 и", "x" * 9 + "İ"]
    runs, place, owner = character_runs(texts)
    found = list(zip(runs[place].tolist(), owner.tolist()))
    assert found == [(run, i) for i, text in enumerate(texts) for run in plain_runs(text)]


def test_runs_over_a_large_alphabet():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 20_000)))
    runs, place, _ = character_runs([text, text])
    assert runs[place].tolist() == 2 * plain_runs(text) and len(runs) == len(text)


def test_chances_equal_a_plain_model(spark, scratch_dir):
    rng = random.Random(5)
    learned = Counter(run for _ in range(40) for run in plain_runs(" ".join(rng.choices(RUSSIAN, k=12))))
    counts = {run: 0 for run in plain_runs("Совсем other text")} | learned
    rows = spark.createDataFrame([("ru", run, n) for run, n in counts.items()], "lang string, run string, n long")
    found = {row.run: row.chance for row in kneser_ney(rows, f"{scratch_dir}/kneser-ney").collect()}
    expected = plain_kneser_ney(counts)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[run], expected[run], rel_tol=1e-9) for run in expected)


def test_random_letters_of_any_script_are_rejected(spark, monkeypatch):
    rng = random.Random(7)
    letters = "".join(RUSSIAN)
    texts = [" ".join(rng.choices(RUSSIAN, k=120)) for _ in range(150)]
    noise = ["".join(rng.choices(letters + "     ", k=600)) for _ in range(10)]
    docs = spark.createDataFrame([(i, text, "ru") for i, text in enumerate(texts + noise)], "doc_id long, text string, lang string")
    labels = spark.range(100).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    judged = {row.doc_id: row for row in filter_by_perplexity(docs, labels).collect()}
    assert len(judged) == len(texts) + len(noise)
    assert not any(judged[i].kept for i in range(150, 160))
    assert sum(judged[i].kept for i in range(100, 150)) >= 45
    # Runs that workers don't hold count the same.
    monkeypatch.setattr(perplexity_filter, "FREQUENT_RUNS", 20)
    for row in filter_by_perplexity(docs, labels).collect():
        assert math.isclose(row.perplexity, judged[row.doc_id].perplexity, rel_tol=1e-9)


def test_no_documents(no_docs, spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert filter_by_perplexity(no_docs, labels).count() == 0
