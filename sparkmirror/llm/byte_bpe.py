"""Byte-level BPE from a rank file: encoding in linear time, and decoding.

A token sequence is what BPE's merges produce exactly when every two neighbours would also come out
of merging just the two. So a piece is covered from the left with the longest token that fits its
predecessor, stepping back where none does. An Aho-Corasick automaton over all tokens, with bytes
written as Latin-1 letters, finds the candidates at every position in one pass.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.llm.corpus import documents, texts
from sparkmirror.llm.tokens import LEADING, LEADING_PATTERN, WordwiseEncoder, tokenizer_file

#: Neighbour checks remembered per Python worker.
MEMO_PAIRS = 500_000

#: Documents handed to Spark at a time.
ROWS_PER_BATCH = 500


NEVER = float("inf")


class Edges(dict):
    """Computed once per token."""

    def __init__(self, edges):
        super().__init__()
        self.edges = edges

    def __missing__(self, token: int):
        self[token] = self.edges(token)
        return self[token]


class ByteBpe(WordwiseEncoder):
    """Encoder and decoder for one vocabulary of byte strings with merge ranks as ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = LEADING_PATTERN):
        super().__init__(LEADING, pattern)
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.around = Edges(self.edges)
        self.pairs: dict[tuple[int, int], bool] = {}

    @cached_property
    def found(self) -> ahocorasick.Automaton:
        """Finds all tokens in a text. Only encoding needs it, so workers that decode never build it."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), (len(token), rank))
        automaton.make_automaton()
        return automaton

    def merge(self, piece: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.piece(piece.encode())])

    def edges(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]]:
        """The first and the last parts that ``token`` passes through while its bytes are merged.

        Each comes with the rank of the merge that uses it up, infinite for the token itself.
        """
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        firsts, lasts = [], []
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(ranked)
            if rank == NEVER:
                break  # a token that merging never makes; it fits nowhere
            at = ranked.index(rank)
            if at == 0:
                firsts.append((parts[0], rank))
            if at == len(parts) - 2:
                lasts.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        made = NEVER if len(parts) == 1 else -1
        return [*firsts, (parts[0], made)], [*lasts, (parts[-1], made)]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two.

        It does unless two parts meet at their border and join before either is used up. Merges run
        by rank, and of equal ranks the leftmost runs first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            ends, starts = self.around[left][1], self.around[right][0]
            known = ends[-1][1] == starts[-1][1] == NEVER and not any(
                (rank := self.ranks.get(a + b, NEVER)) < until_a and rank <= until_b and rank != NEVER
                for a, until_a in ends
                for b, until_b in starts
            )
            if len(self.pairs) < MEMO_PAIRS:
                self.pairs[left, right] = known
        return known

    def piece(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        starting: list[list[tuple[int, int]]] = [[] for _ in data]
        for last, (length, rank) in self.found.iter(data.decode("latin-1")):
            starting[last - length + 1].append((length, rank))  # the longest comes last
        ids, at, dead = [], 0, set()
        while at < len(data):
            for length, rank in reversed(starting[at]):
                if at + length not in dead and (not ids or self.fits(ids[-1], rank)):
                    ids.append(rank)
                    at += length
                    break
            else:
                dead.add(at)  # no sequence of merges ends a token here
                at -= len(self.tokens[ids.pop()])
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(read_ranks(path))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of each row of ``docs`` (doc_id, text).

    A null or empty text has no ids. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                ids = pa.array([encoder(text) for text in batch["text"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (with ids) plus the binary column ``decoded``: the bytes its ids stand for."""

    @F.arrow_udf("binary")
    def run(ids: pa.Array) -> pa.Array:
        decoder = byte_bpe(ranks_path)
        return pa.array([decoder.decode(x) for x in ids.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", run("ids"))


class Decimals(dict):
    """Ids as decimal text."""

    def __missing__(self, number: int) -> str:
        self[number] = str(number)
        return self[number]


@F.arrow_udf(T.StringType())
def decimal_ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 of the ids written as decimal numbers with commas between."""
    decimal = Decimals()
    numbers = (np.frombuffer(x, "<u4").tolist() for x in ids.to_pylist())
    return pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in numbers])


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = decode(encode(documents(spark, folder), ranks), ranks)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        decimal_ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
