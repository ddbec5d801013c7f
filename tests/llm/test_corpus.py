"""Fingerprints, sharding, near duplicates, languages, search and line removal against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from llm_frames import frame, odd_texts, prose

from sparkmirror.llm import boilerplate, components, language, near_duplicates, shards, sketches


def test_fingerprints_follow_the_next_document(spark):
    texts = odd_texts()
    rows = sketches.compare_with_edited(frame(spark, texts)).orderBy("doc_id").collect()
    known = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, known, strict=True)):
        after = known[(i + 1) % len(known)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == sketches.as_text(sketches.sketch(text.encode()))
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1) == (text == after)
    assert sketches.compare_with_edited(frame(spark, [])).count() == 0


def test_sketches_merge_and_estimate_containment():
    part, rest = prose(1, 3000).encode(), prose(2, 40_000, "de").encode()
    whole = part + rest
    both = sketches.merge(sketches.sketch(part), sketches.sketch(rest))
    assert sketches.containment(both, sketches.sketch(whole)) > 0.97
    assert sketches.containment(sketches.sketch(part), sketches.sketch(whole)) > 0.97
    a, b = set(sketches.shingle_hashes(part).tolist()), set(sketches.shingle_hashes(whole).tolist())
    assert abs(sketches.likeness(sketches.sketch(part), sketches.sketch(whole)) - len(a & b) / len(a | b)) < 0.05


def test_shards_are_balanced_numbered_and_moved_sparingly(spark, tmp_path):
    slotted = shards.with_slot(frame(spark, [*odd_texts()[:10], *(prose(i, 50) for i in range(3000))]))
    sizes = shards.slot_sizes(slotted)
    of_slot = shards.balanced_map(sizes)
    rows = shards.assign(slotted, of_slot).collect()
    loads, places = Counter(), {}
    for r in rows:
        loads[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.position)
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    grown = shards.rebalanced(of_slot, sizes, shards.SHARDS + 1)
    moved = sum(sizes.get(s, 0) for s in range(shards.SLOTS) if grown[s] != of_slot[s])
    assert moved < 1.1 * sum(sizes.values()) / (shards.SHARDS + 1)
    for version, slots in enumerate((of_slot, grown)):
        shards.save_map(spark, f"{tmp_path}/map", version, slots)
    assert shards.load_map(spark, f"{tmp_path}/map") == (1, grown)
    assert shards.load_map(spark, f"{tmp_path}/map", 0) == (0, of_slot)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 7), (500, 500), (200, 201)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert {found[i] for i in range(100, 141)} == {100}
    assert {found[i] for i in (3, 7, *range(8, 60))} == {3}
    assert found[201] == 200 and 500 not in found
    assert components.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def brute_groups(texts, length: int, percent: int) -> list[int]:
    sets = [near_duplicates.shingles(near_duplicates.words_of(t or ""), length) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [g + 1 for g in group]


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, length, percent):
    texts = odd_texts()
    for base in range(6):
        words = [f"{w}{i}" for i, w in enumerate(prose(base, 120).split())]
        for copy in range(14):  # from no to many replaced words, so that links end in the middle of the group
            texts.append(" ".join("new" if i % 120 in range(5, 5 + copy // 2 * 7, 7) else w for i, w in enumerate(words)))
    rows = near_duplicates.near_duplicates(frame(spark, texts), length, percent).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == brute_groups(texts, length, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    left = near_duplicates.without_near_duplicates(frame(spark, texts), length, percent)
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in rows})


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(i, 40, lang), lang) for i in range(400) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = language.train(docs.filter(~language.held_out()))
    found = docs.filter(language.held_out()).withColumn("found", language.predict(docs, filters)).collect()
    assert found and all(r.found.lang_pred == r.lang and 0.5 < r.found.score <= 1 for r in found)
    odd = frame(spark, odd_texts())
    odd = odd.select("doc_id", language.predict(odd, filters).alias("found")).orderBy("doc_id").collect()
    assert [r.found.lang_pred for r in odd][:3] == ["und"] * 3 and odd[5].found.lang_pred == "und"
    assert language.train(docs.limit(0)).predict("text") == ("und", 0.0)


def test_lines_of_many_sites_go_and_others_stay(spark):
    notice = "All rights reserved by the made-up company."
    texts = [f"{notice}\n{prose(i, 30)}\nA line on few sites only, number {i % 3}." for i in range(12)]
    texts += [notice, None, "", f" {notice} \n{prose(77, 30)}"]
    cleaned = boilerplate.without_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(cleaned, texts, strict=True):
        expected = text and "\n".join(x for x in text.split("\n") if x.strip() != notice)
        assert row.text == expected and row.n_chars == len(expected or "")
    assert cleaned[0].line == "y" and boilerplate.without_boilerplate(frame(spark, [])).count() == 0


def test_long_notices_go_and_copied_documents_stay(spark):
    notice = [f"Made-up licence, clause {i}: {prose(500 + i, 20)}" for i in range(5)]
    copied = [prose(600 + i, 25) for i in range(4)]
    own = [prose(i, 12) for i in range(12)]
    texts = ["\n".join([*notice, text] if i % 2 else [text, "", *notice]) for i, text in enumerate(own)]
    for i in range(24):  # every other copy has one word replaced, each time in another line
        lines = list(copied)
        if i % 2:
            words = lines[i // 2 % 4].split()
            words[5 + i // 2] = f"edit{i}"
            lines[i // 2 % 4] = " ".join(words)
        texts.append("\n".join([*lines, *(notice if i < 3 else [])]))
    cleaned = boilerplate.without_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == ["\n".join(x for x in t.split("\n") if x not in notice) for t in texts]


def test_short_menu_lines_go_and_common_words_stay(spark):
    menu = ["Log in now", "Imprint"]
    texts = []
    for i in range(48):
        single = [w.capitalize() + "." for w in prose(700 + i, 8).replace(",", "").replace(".", "").split()]
        texts.append("\n".join([*single[:4], prose(i, 200), *(menu if i % 5 else []), *single[4:], "---", prose(800 + i, 200)]))
    cleaned = boilerplate.without_boilerplate(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == ["\n".join(x for x in t.split("\n") if x not in menu) for t in texts]
