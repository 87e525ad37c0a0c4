"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, n_words double, key string, tokens string"
WORDS = [a + b for a in "ka lo mi nu re sa to vi zu pe".split() for b in "la ne ri so tu da fe go hi ju".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, repeated, periodic, multi-byte and long texts, with copies and near copies."""
    base = prose(1, 120)
    return [
        None, None, "", "", " \n\t ", "word", "word", "Word", "two words", base, base, base.upper(), "ha " * 200, "aaaa" * 60,
        "\0" * 70, "x" * 60 + "\0" * 60, "日本語のテキスト " * 20, "é" * 90, prose(2, 30_000), prose(2, 60) + "\n" + prose(2, 60),
        *[edited(base, i, 0.02 * (i % 6)) for i in range(12)], base + "\n" + prose(3, 40), prose(3, 40) + " " + base[100:500],
    ]


def odd_rows() -> list[tuple]:
    """The odd texts with null languages and sources and with columns whose names operators use themselves."""
    return [
        (i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "x", 0.5, None, "y")
        for i, t in enumerate(odd_texts())
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
