"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from llm_frames import frame

from sparkmirror.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit(word, x)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        if form and counts[form] < 2 * n:
            form = None
        rows[word] = [form, n, len(near), counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return {w: tuple(r) for w, r in rows.items()}


def run(spark, words):
    rows = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, near int")).collect()
    found = {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in rows}
    assert len(found) == len(rows)
    return found


def invented(seed: int, size: int) -> list[str | None]:
    """Random words over few letters, so that many are near, with edited copies."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abéz", k=pick.randint(4, 9))) for _ in range(size)]
    words += [w[:i] + pick.choice(["", "a", "ÿ"]) + w[i + 1 :] for w in words for i in [pick.randrange(len(w))]]
    return [w for w in words for _ in range(pick.choice([1, 3, 3, 4, 9, 30]))] + [None, "", "aaaaa", "aaaaa", "aaaaa", "aaaaaa", "aaaaaa", "aaaaaa"]


def test_equals_comparing_all_words(spark):
    words = invented(1, 500) + ["x" * 3000] * 3 + ["x" * 3001] * 9
    assert run(spark, words) == brute_force(words)


def test_small_indexes_find_the_same(spark, monkeypatch):
    words = invented(2, 200)
    tiny = [(w, n) for w, n in Counter(w for w in words if w and len(w) >= 5).items()]
    monkeypatch.setattr(spelling, "INDEX_WORDS", 7)
    pairs = set()
    for backward in (False, True):
        for length in range(5, 11):
            first = length // 2
            key = (lambda w: w[first - length :]) if backward else (lambda w: w[:first])
            groups = {}
            for w, n in tiny:
                if len(w) in (length, length + 1):
                    groups.setdefault(key(w), []).append((w, n))
            for group in groups.values():
                ws, ns = zip(*group)
                found = list(spelling.near_words(list(ws), list(ns), np.full(len(ws), length), backward))
                assert len(set(found)) == len(found) and not pairs.intersection(found)
                pairs.update(found)
    assert {(a, b) for a, b, _ in pairs} == {(a, b) for a, _ in tiny for b, _ in tiny if one_edit(a, b)}


def test_words_of_texts(spark):
    docs = frame(spark, ["Straße ÀB×CDE ab-cdefg, ABCDE\nﬁfth naïveté", None, "", "x1yyyyyz"])
    assert [r.word for r in spelling.text_words(docs).collect()] == ["straße", "Àb×cde", "cdefg", "abcde", "naïveté", "yyyyyz"]


def test_no_words(spark):
    assert run(spark, []) == {} and run(spark, [None, "abcd", "once upon"]) == {}
