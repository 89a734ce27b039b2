"""Small document tables with the rows that real corpora hold: nulls, copies and odd columns."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, kept string, document string"

SENTENCES = [
    "The river was high and the town of the north kept its boats on the hill for days.",
    "An old clock in the hall rings twice at noon, and nobody knows who winds it.",
    "Der alte Garten liegt hinter dem Haus und die Kinder spielen dort mit dem Hund.",
]


def _text(number: int, words: int) -> str:
    """Invented text: the word order depends on ``number`` alone."""
    pool = " ".join(SENTENCES).split()
    return " ".join(pool[(number * 7 + i * (number % 5 + 1) + i * i) % len(pool)] for i in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows with null and repeated ids, null and empty texts, and one very long text."""
    rows = [(i, _text(i, 60 + 10 * i), "en", "x", "y") for i in range(20)]
    rows += [(100, rows[3][1].upper(), "en", None, None), (101, rows[3][1] + " indeed", None, None, None)]
    rows += [(200, None, "en", None, None), (201, "", None, None, None), (202, " \n\t ", "de", None, None)]
    rows += [(5, rows[5][1], "en", "x", "y"), (None, rows[6][1], "en", None, None), (None, None, None, None, None)]
    rows += [(300, _text(9, 30_000) + " é 中 ▁", "fr", None, None), (301, "one", "en", None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
