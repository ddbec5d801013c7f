"""Token stores, length limits, packing and byte-level BPE against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken
from comparing import normalized
from llm_frames import frame, odd_texts, prose
from tokenizers import Tokenizer

from sparkmirror.llm import byte_bpe, lengths, packing, token_store
from sparkmirror.llm.tokens import DROPPED, LEADING, LEADING_PATTERN, TextEncoder, tokenizer_file

FILES = [("byte_bpe_50k.json", LEADING), ("word_bpe_49k.json", DROPPED)]


def library(name: str):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name,spaces", FILES)
def test_wordwise_encoding_equals_the_library(name, spaces):
    encoder, whole = TextEncoder(tokenizer_file(name), spaces), library(name)
    tricky = ["a  b", " lead", "trail ", "x \n \n y", "don't DON'T 'S", "\x1c a!\x1c!b \x1c", "İ ß ΑΣ. ǅ ª", "<|endoftext|> a <|endoftext|>"]
    for text in [*odd_texts(), *tricky]:
        assert np.frombuffer(encoder(text or ""), "<u4").tolist() == whole(text), text


def test_token_store_holds_every_id_in_order(spark, tmp_path):
    texts = odd_texts()
    path = f"{tmp_path}/store"
    token_store.write_token_store(frame(spark, texts), path, tokenizer_file("byte_bpe_50k.json"))
    rows = token_store.read_token_store(spark, path).orderBy("doc_id").collect()
    whole, start = library("byte_bpe_50k.json"), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*whole(text), token_store.END_ID]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_token_store_of_nothing_is_empty(spark, tmp_path):
    token_store.write_token_store(frame(spark, []), f"{tmp_path}/none", tokenizer_file("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, f"{tmp_path}/none").count() == 0


def test_context_limits_match_sql_and_brute_force(spark):
    counts = [0, 0, 3, 3, 7, 1030, 5000, 5000, 1, 2047]
    histogram = spark.createDataFrame([(n,) for n in counts], "n_tokens bigint").groupBy("n_tokens").count()
    limits = lengths.context_limits(histogram.withColumnRenamed("count", "n_docs"))
    con = duckdb.connect()
    con.execute("CREATE TABLE lengths (n_tokens BIGINT)")
    con.executemany("INSERT INTO lengths VALUES (?)", [(n,) for n in counts])
    assert normalized(limits.collect()) == normalized(con.execute(lengths.CONTEXT_LIMITS_SQL).fetchall())
    for context in (0, 2, 3, 2048, 9999):
        assert lengths.tokens_within(limits, context).first().tokens == sum(min(n, context) for n in counts)


def test_packing_places_each_id_once(spark):
    texts = [*odd_texts(), *(prose(i, 20 + 37 * (i % 40)) for i in range(300))]
    whole = library("word_bpe_49k.json")
    expected = {i + 1: [*whole(t), packing.END_ID] for i, t in enumerate(texts)}
    rows = packing.pack(frame(spark, texts).coalesce(2), tokenizer_file("word_bpe_49k.json")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in pieces.items()} == expected
    filled = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        filled.append(end)
    assert max(filled) <= packing.WINDOW
    assert sum(n < packing.WINDOW for n in filled) <= 2  # one per task


def test_sum_of_squares_rule_picks_the_least_increase():
    random = np.random.default_rng(3)
    packer = packing.Packer(12, 0)
    for length in random.integers(1, 13, 400).tolist():
        counts = packer.counts[:12].copy()

        def after(level: int) -> int:
            new = counts.copy()
            new[level] -= level > 0
            if level + length < 12:
                new[level + length] += 1
            return int((new**2).sum())

        options = [h for h in range(13 - length) if h == 0 or counts[h]]
        assert after(packer.level_for(length)) == min(map(after, options))
        list(packer.place((1, 0, length, b"\0\0\0\0" * length)))


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    reference = tiktoken.Encoding("reference", pat_str=LEADING_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(), "thethethe" * 500, "éàüñ" * 300, "á​﻿", "<|endoftext|>"]
    for r in byte_bpe.decode(byte_bpe.encode(frame(spark, texts), path), path).collect():
        text = texts[r.doc_id - 1] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
