"""Small made-up corpora with odd rows for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, words string, bits int"


def rows(texts, first=0):
    """Documents with columns whose names the operators use themselves."""
    return [
        (i, t, (None, "en", "de")[i % 3], (None, "a", "b", "b")[i % 4], None if t is None else len(t), "x", None, "y", 7)
        for i, t in enumerate(texts, first)
    ]


def documents(spark, texts, more=()):
    return spark.createDataFrame([*rows(texts), *more], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}x" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, one very long text, characters beyond the basic plane."""
    long = prose(99, 30_000)
    return [None, "", " \t\n", "one", "One", "two  words", "two words", long, long, long + " end", "𝐀 é ß " * 4, *(prose(i % 12, 60) for i in range(40))]
