"""How the tokens of two tokenizers overlap in a corpus.

Both tokenizers cut a text's bytes into tokens. Byte offsets where both end a token cut the tokens into
groups. Most groups are one token against one token of the same bytes. A fixed array gives that partner
for each id, so these groups are counted in vectors as long as the vocabulary. Only the other, irregular
groups are shuffled to be counted.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.llm.corpus import documents, texts
from sparkmirror.llm.tokens import BYTE_LETTERS, LEADING, WordMemo, byte_letters, text_encoder, tokenizer_file
from sparkmirror.sources.workspace import saved

#: Chunks of text remembered per Python worker.
MEMO_CHUNKS = 250_000

#: Documents handed to Spark at a time.
ROWS_PER_BATCH = 500

#: A group with at least one in this many of all irregular groups' occurrences is common; so at most this many are.
COMMON_SHARE = 1000

#: A word with the space before it, what follows a word, or all up to the next space.
_CHUNK = regex.compile(r"[ \n]+\p{L}++(?![^ \n]*[\p{L}\p{N}'])|[ \n]+[^ \n]*|[^ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_CHUNK_START = re.compile(r"(?<=\S)(?=[ \n])")
#: No piece of B may cross the border between two chunks.
_BORDER = regex.compile(r"[^ \n][ \n]|\p{L}[^\p{L}\p{N}]| \n|\n.")


def chunks(text: str) -> list[str]:
    """``text``, which starts with a space, cut where neither tokenizer joins what is on both sides."""
    return _CHUNK_START.split(text) if _OTHER_SPACE.search(text) else _CHUNK.findall(text)


class Aligned(NamedTuple):
    """Groups of one chunk of text."""

    groups: str  # ids as "a1,a2|b1;a3|b2"
    n_a: int
    same: bytes  # A ids of the groups that are an A token and its partner, as 32-bit integers
    irregular: str  # the other groups


def links(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int]]:
    """Places of the A and B tokens whose bytes overlap, in a group where both cover the same bytes."""
    i = j = 0
    while i < len(a_ends) and j < len(b_ends):
        yield i, j
        a, b = a_ends[i], b_ends[j]
        i, j = i + (a <= b), j + (b <= a)


class Aligner:
    """A byte-level BPE vocabulary (A) beside a SentencePiece vocabulary (B)."""

    def __init__(self, a_path: str, b_path: str):
        self.a = text_encoder(a_path, LEADING)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(letters[x] for x in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        single = [self.b.is_byte(i) for i in range(len(pieces))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if one else p.replace("▁", " ").encode() for p, one in zip(pieces, single)]
        partner = {data: i for one in (True, False) for i, data in enumerate(self.b_bytes) if single[i] == one}
        #: For each A id the B id of the same bytes, or -1.
        self.partner = [partner.get(data, -1) for data in self.a_bytes]
        text_pieces = (p.replace("▁", " ") for i, p in enumerate(pieces) if not (single[i] or self.b.is_control(i) or self.b.is_unknown(i)))
        self.cut = not any(map(_BORDER.search, text_pieces))
        self.memo = WordMemo(self.chunk, MEMO_CHUNKS)

    def a_ids(self, chunk: str) -> list[int]:
        if chunk[0] == " " and chunk[1:].isalpha():
            return [token.id for token in self.a.tokenizer.model.tokenize(byte_letters(chunk))]
        return np.frombuffer(self.a.pieces(chunk), "<u4").tolist()

    def b_ids(self, chunk: str) -> list[int]:
        """The library puts a space before every text but the empty one, so others get a line break to be cut off."""
        if chunk == " ":
            return [self.b.piece_to_id("▁")]
        return self.b.encode(chunk[1:]) if chunk[0] == " " else self.b.encode(f"\n{chunk}")[2:]

    def chunk(self, chunk: str) -> Aligned | None:
        """Groups of a chunk; None if the tokens of A or B do not join to its bytes."""
        a, b, data = self.a_ids(chunk), self.b_ids(chunk), chunk.encode()
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        b_ends = {end: j for j, end in enumerate(accumulate(map(len, b_bytes)), 1)}
        groups, same, irregular = [], [], []
        first_a = first_b = 0
        for i, end in enumerate(accumulate(map(len, a_bytes)), 1):
            j = b_ends.get(end)
            if j is None:
                continue
            one = i == first_a + 1 and j == first_b + 1
            if one:
                group = f"{a[first_a]}|{b[first_b]}"
            else:
                group = f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}"
            groups.append(group)
            if one and self.partner[a[first_a]] == b[first_b]:
                same.append(a[first_a].to_bytes(4, "little"))
            else:
                irregular.append(group)
            first_a, first_b = i, j
        return Aligned(";".join(groups), len(a), b"".join(same), ";".join(irregular))

    def __call__(self, text: str) -> list[Aligned]:
        """Groups of each chunk of a text; none if its bytes are not kept."""
        if not text:
            return []
        text = f" {text}"
        found = [self.memo[c] for c in chunks(text)] if self.cut else [self.chunk(text)]
        return [] if None in found else found

    def forget(self) -> None:
        """Free the remembered chunks and words. Results stay the same; later texts only take longer."""
        for memo in (self.memo, self.a.words, self.a.others):
            memo.clear()

    def group_links(self, group: str) -> Counter[tuple[int, int]]:
        """How often each id pair is linked in a group."""
        a, b = ([int(i) for i in side.split(",")] for side in group.split("|"))
        ends = (np.cumsum([len(data[i]) for i in ids]).tolist() for ids, data in ((a, self.a_bytes), (b, self.b_bytes)))
        return Counter((a[i], b[j]) for i, j in links(*ends))


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(a_path, b_path)


ALIGNED_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "same array<int>, irregular map<string, int>"
)


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The groups of each row of ``docs``: counts, a digest, A ids of one-to-one groups, and irregular groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        names = [part.split()[0] for part in ALIGNED_SCHEMA.split(", ")[:6]] + ["same", "irregular"]
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                rows, same, irregular = [], [], []
                for text in batch["text"]:
                    found = align(text.as_py())
                    parts = list(zip(*found)) or [(), (), (), ()]
                    groups = ";".join(parts[0])
                    n_groups = groups.count(";") + 1 if found else 0
                    # In a group, every token but the first two brings one more link.
                    n_links, n_a = groups.count(",") + n_groups, sum(parts[1])
                    digest = hashlib.sha256(groups.encode()).hexdigest() if found else ""
                    rows.append((n_a, n_links + n_groups - n_a, n_groups, n_links, digest))
                    same.append(np.sort(np.frombuffer(b"".join(parts[2]), "<i4")))
                    others = ";".join(filter(None, parts[3]))
                    irregular.append(list(Counter(others.split(";")).items()) if others else [])
                types = [pa.int64()] * 4 + [pa.string()]
                columns = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
                columns += [pa.array(same, pa.list_(pa.int32())), pa.array(irregular, pa.map_(pa.string(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return texts(docs).mapInArrow(run, ALIGNED_SCHEMA)


def same_counts(rows: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """a, b, n: how often one-to-one groups link each A id with its partner. Every task counts in one vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        align.forget()  # all texts are aligned by now
        partner = np.array(align.partner)
        total = np.zeros(len(partner), np.int64)
        for batch in batches:
            total += np.bincount(batch["same"].flatten().to_numpy(), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (met, partner[met], total[met])], names=["a", "b", "n"])

    return rows.select("same").mapInArrow(run, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))


def irregular_links(groups: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``groups`` (group, n) as their linked pairs: group, n, a, b, times (links of that pair in the group)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        for batch in batches:
            rows = [
                (group, n, a, b, times)
                for group, n in zip(batch["group"].to_pylist(), batch["n"].to_pylist())
                for (a, b), times in align.group_links(group).items()
            ]
            types = [pa.string()] + [pa.int64()] * 4
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "n", "a", "b", "times"])

    return groups.mapInArrow(run, "group string, n bigint, a bigint, b bigint, times bigint")


class Alignment(NamedTuple):
    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> Alignment:
    """Align the tokens of two vocabularies over all texts of ``docs`` (doc_id, text).

    ``pairs`` has the linked id pairs of the whole corpus: a, b, n (links) and best (whether n is the
    highest of its B id, ties included). ``documents`` has one row per row of ``docs``: doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links of best pairs), count_sum (sum of n over links) and
    groups_sha256. A text that is null, empty or not kept byte for byte by either tokenizer has
    no tokens: all counts are 0 and the digest is ''. Repeated rows stay and count each time.
    """
    spark = docs.sparkSession
    rows = saved(aligned(docs, a_path, b_path).withColumn("row", F.monotonically_increasing_id()), "aligned")
    irregular = rows.select("row", F.explode("irregular").alias("group", "times_here"))
    groups = saved(irregular.groupBy("group").agg(F.sum("times_here").alias("n")), "groups")
    linked = saved(irregular_links(groups, a_path, b_path), "group-links")
    same = same_counts(rows, a_path, b_path)
    counts = same.unionByName(linked.select("a", "b", (F.col("n") * F.col("times")).alias("n")))
    counts = saved(counts.groupBy("a", "b").agg(F.sum("n").alias("n")), "pair-counts")
    # One row per B id, so at most as many as its vocabulary has.
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    pairs = counts.join(F.broadcast(highest), "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    pairs = saved(pairs, "pairs")

    score = linked.select("group", "a", "b", "times", F.col("n").alias("group_n")).join(pairs, ["a", "b"]).groupBy("group")
    scores = score.agg(
        F.first("group_n").alias("group_n"),
        F.sum(F.col("times") * F.col("n")).alias("group_sum"),
        F.sum(F.col("times") * F.col("best").cast("int")).alias("group_best"),
    )
    scores = saved(scores, "group-scores")
    # Common groups are few by definition and are sent to every task. No other group is frequent enough to burden one.
    total = groups.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(scores.filter(F.col("group_n") * COMMON_SHARE >= total))
    others = irregular.join(common.select("group"), "group", "left_anti")
    scored = irregular.join(common, "group").unionByName(others.join(scores, "group"))
    sums = scored.groupBy(F.col("row").alias("scored_row")).agg(
        F.sum(F.col("times_here") * F.col("group_best")).alias("group_best"),
        F.sum(F.col("times_here") * F.col("group_sum")).alias("group_sum"),
    )

    # At most one row per A id.
    table = pairs.join(same.select("a", "b"), ["a", "b"]).select("a", "n", "best").toPandas()
    vectors = np.zeros((2, int(table["a"].max()) + 1 if len(table) else 1), np.int64)
    vectors[:, table["a"]] = table["best"], table["n"]
    of_same = spark.sparkContext.broadcast(vectors)

    def part_score(ids: pa.Array) -> pa.Array:
        values, offsets = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        running = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(of_same.value[:, values], axis=1)], axis=1)
        best, total = running[:, offsets[1:]] - running[:, offsets[:-1]]
        return pa.StructArray.from_arrays([pa.array(best), pa.array(total)], names=["best", "sum"])

    @F.arrow_udf("struct<best: bigint, sum: bigint>")
    def same_score(ids: pa.Array) -> pa.Array:
        starts = range(0, max(len(ids), 1), ROWS_PER_BATCH)
        return pa.concat_arrays([part_score(ids.slice(at, ROWS_PER_BATCH)) for at in starts])

    whole = rows.withColumn("of_same", same_score("same")).join(sums, F.col("row") == F.col("scored_row"), "left")
    result = whole.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("of_same.best") + F.coalesce("group_best", F.lit(0))).alias("n_best"),
        (F.col("of_same.sum") + F.coalesce("group_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
    return Alignment(result, pairs)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` aligned between a byte-level BPE and a SentencePiece vocabulary."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(documents(spark, folder), *paths).documents
