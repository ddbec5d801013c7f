"""Tokenizer alignment against a brute-force version built from the libraries' own encodings."""

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from llm_frames import frame, odd_texts, prose
from tokenizers import Tokenizer, decoders

from sparkmirror.llm.alignment import align_tokenizers
from sparkmirror.llm.tokens import BYTE_LETTERS, tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def token_bytes():
    """Functions from a text to its (id, bytes) tokens, each text encoded whole."""
    a = Tokenizer.from_file(tokenizer_file(A))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    letter = {x: i for i, x in enumerate(BYTE_LETTERS)}

    def of_b(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_a(text: str):
        return [(i, bytes(letter[x] for x in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]

    return encode_a, lambda text: [(i, of_b(i)) for i in b.encode(text)]


def spans(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def brute_force(texts):
    """doc_id to (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)."""
    encode_a, encode_b = token_bytes()
    found, counts = [], Counter()
    for text in texts:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            found.append(None)
            continue
        a, b = list(spans(a)), list(spans(b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        links, groups, start = [], [], 0
        for end in ends:
            inside = [[t for t in side if start <= t[1] < end] for side in (a, b)]
            links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in inside))
            start = end
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    rows = []
    for doc in found:
        if doc is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        links = doc[3]
        best = sum(counts[x] == highest[x[1]] for x in links)
        rows.append((*doc[:3], len(links), best, sum(counts[x] for x in links), doc[4]))
    return rows


def run(spark, texts):
    docs = frame(spark, texts)
    rows = align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)).documents.orderBy("doc_id").collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]


def test_equals_brute_force_on_odd_texts(spark):
    # Invented: white space of all kinds, letters the vocabularies lack, special tokens as text.
    tricky = ["a  b", " lead", "trail ", "x \n \n y", "\n\nz\n", "a\tb \t c\r\n d", "\x1c a!\x1c!b", "a▁b", "<s> </s> <|endoftext|> <0x41>"]
    tricky += ["1 234,567.89", " x  y", "café café", "你好 世界", "x　 y", "a\u0000b", "{\r\n}", "aaaaaaaaaaaaaaa " * 9]
    texts = [*odd_texts()[:10], *tricky, *(prose(i, 80, lang) for i in range(8) for lang in ("en", "de")), "y" * 3000]
    assert run(spark, texts) == brute_force(texts)


def test_equals_brute_force_on_stored_documents(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").select("text").collect()]
    assert run(spark, texts) == brute_force(texts)


def test_repeated_rows_count_each_time(spark):
    docs = frame(spark, ["one two three", None]).union(frame(spark, ["one two three", ""]))
    rows = align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)).documents.collect()
    same = [r for r in rows if r.doc_id == 1]
    assert len(rows) == 4 and len(same) == 2 and same[0] == same[1]
    assert same[0].count_sum == 2 * same[0].n_links


def test_nothing_gives_nothing(spark):
    assert run(spark, []) == [] and run(spark, [None, ""]) == [(0, 0, 0, 0, 0, 0, "")] * 2
