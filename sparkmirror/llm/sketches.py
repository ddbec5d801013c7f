"""Document fingerprints that compare texts of very different lengths.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. Two fingerprints so
hold the same sample of both texts, whatever their lengths: the share of one found in the other
estimates containment, and the union of two is the fingerprint of both texts together. Short texts
would keep almost nothing, so at least ``LEAST`` smallest hashes stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.llm.corpus import documents, shuffle_partitions, slice_bounds, texts, with_slice

#: Bytes per shingle.
SHINGLE = 16
#: Hashes are 32 bits wide; those below this value stay, one in 32.
THRESHOLD = 2**32 // 32
LEAST = 64

ROWS_PER_BATCH = 500
NO_ID = -(2**63)


def shingle_hashes(text: bytes) -> np.ndarray:
    """A 32-bit hash of each run of 16 bytes. A shorter text is one shingle; an empty one has none."""
    if not text:
        return np.empty(0, np.uint32)
    padded = text.ljust(SHINGLE, b"\0")
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[8:]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def sketch(text: bytes) -> np.ndarray:
    """Ascending distinct hashes below the threshold, or the ``LEAST`` smallest if those are fewer."""
    hashes = shingle_hashes(text)
    below = np.unique(hashes[hashes < THRESHOLD])
    return below if len(below) >= LEAST else np.unique(hashes)[:LEAST]


def reach(kept: np.ndarray) -> int:
    """The value below which a sketch holds every hash of its text."""
    return 2**32 if len(kept) < LEAST else max(THRESHOLD, int(kept[-1]) + 1)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of two texts' shingles together."""
    both = np.union1d(a, b)
    return both[both < min(reach(a), reach(b))]


def shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Hashes in both sketches, in a and in b, as far as both are complete."""
    end = min(reach(a), reach(b))
    a, b = a[: np.searchsorted(a, end)], b[: np.searchsorted(b, end)]
    return len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of all shingles that both texts have. Two empty texts are alike."""
    both, in_a, in_b = shared(a, b)
    return both / (in_a + in_b - both) if in_a + in_b else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    both, in_a, _ = shared(a, b)
    return both / in_a if in_a else 1.0


def as_text(kept: np.ndarray) -> str:
    """Eight hexadecimal digits per hash, ascending."""
    return kept.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint column of a text column; null counts as empty, whose fingerprint is empty."""
    return pa.array([as_text(sketch((t or "").encode())) for t in text.to_pylist()])


@F.arrow_udf(T.DoubleType())
def fingerprint_containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """Containment of the texts behind column ``a`` in those behind ``b``."""
    return pa.array([containment(from_text(x or ""), from_text(y or "")) for x, y in zip(a.to_pylist(), b.to_pylist())])


def with_next_in_slice(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in slices of the id range, each followed by the next slice's first row.

    That row has ``ahead`` true. The last slice is followed by the first row of all. Text is
    shuffled once, and apart from one row per slice nothing is sent twice.
    """
    slices = shuffle_partitions(docs.sparkSession)
    placed = with_slice(texts(docs), slice_bounds(docs, slices)).withColumn("key", F.coalesce("doc_id", F.lit(NO_ID)))
    firsts = sorted(tuple(r) for r in placed.groupBy("slice").agg(F.min("key")).collect())  # one row per slice
    before = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(before, "head bigint, before int")
    own = F.struct(F.col("slice").alias("to"), F.lit(False).alias("ahead"))
    other = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("to"), F.lit(True).alias("ahead")))
    # One row per slice is broadcast.
    joined = placed.join(F.broadcast(heads), F.col("key") == F.col("head"), "left")
    sent = joined.select("doc_id", "text", F.explode(F.array_compact(F.array(own, other))).alias("at"))
    rows = sent.select("doc_id", "text", "at.to", "at.ahead").repartitionById(slices, F.col("to"))
    return rows.sortWithinPartitions("ahead", "doc_id", "text").select("doc_id", "text", "ahead")


def half_replaced(text: str, other: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


EDITED_SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of a half replaced copy, and how alike they are.

    The copy takes its second half from the start of the next document by doc_id (after the last, the
    first). near_edited and near_next are the likeness to the copy and to the next document. Null
    texts count as empty; rows of one doc_id follow each other by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in EDITED_SCHEMA.split(", ")]
        rows: list[tuple] = []
        last = None
        for batch in batches:
            for doc_id, text, ahead in zip(batch["doc_id"].to_pylist(), batch["text"], batch["ahead"].to_pylist()):
                text = text.as_py()
                kept = sketch(text.encode())
                if last:
                    last_id, last_text, last_kept = last
                    edited = half_replaced(last_text, text).encode()
                    other = sketch(edited)
                    digest = hashlib.sha256(edited).hexdigest()
                    near = likeness(last_kept, other), likeness(last_kept, kept)
                    rows.append((last_id, len(last_text), digest, as_text(last_kept), as_text(other), *near))
                if len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                    rows = []
                last = None if ahead else (doc_id, text, kept)
                if ahead:
                    break
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    return with_next_in_slice(docs).mapInArrow(run, EDITED_SCHEMA)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of ``folder``, measured against half replaced copies."""
    return compare_with_edited(documents(spark, folder))
