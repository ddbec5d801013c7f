"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, slice string, line string, node string"

WORDS = {
    "en": "the house and river was with some people walking over green hills when night came".split(),
    "de": "das Haus und der Fluss war mit einigen Leuten über grüne Hügel gegangen als Nacht wurde".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "s", ",", "."]) for _ in range(words))


def frame(spark, texts, first: int = 1):
    """Documents with ids from ``first``, and extra columns named like the operators' own."""
    rows = [(first + i, t, "en", f"site{i % 12}", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    long = prose(99, 30_000)
    return [None, "", " ", "a", "\n\n", "1234 !?", "  two  spaces \n\t tab ", "naïve é́ 日本語 😀", "same text here", "same text here", long, "x" * 9000, prose(1, 50)]
