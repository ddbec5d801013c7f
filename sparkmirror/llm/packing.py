"""Packing documents into fixed training windows with the sum-of-squares rule.

Packing is online: each task places its documents as they come, holding only a count of open windows
per fill level. A piece goes to the level where the sum of squared counts of partly filled windows
grows least, which keeps every level stocked and so finds exact fits for later pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.llm.corpus import documents, texts
from sparkmirror.llm.tokens import DROPPED, text_encoder, tokenizer_file

WINDOW = 2048
END_ID = 1

#: Pieces handed to Spark at a time.
ROWS_PER_BATCH = 500

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Packer:
    """Windows of one task. Pieces are (doc_id, start, doc_tokens, ids as bytes)."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next_sequence = size, first_sequence
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]  # by fill level
        self.counts = np.zeros(size + 1, np.int64)

    def level_for(self, length: int) -> int:
        """Fill level whose window takes a piece of ``length`` at the least sum of squares; 0 opens a window.

        Moving a window from level h to h + length changes the sum by 2 (N[h + length] - N[h] + 1),
        without the terms of an empty or a full window, which are never counted.
        """
        last = self.size - length
        before, after = self.counts[: last + 1], self.counts[length : self.size + 1]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[last] = 1 - 2 * before[last] if last else 0  # filled to the end
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        # Of equal changes the fullest window is taken.
        return int(last - np.argmin(change[::-1]))

    def rows(self, pieces: list[tuple]) -> Iterator[tuple]:
        """A finished window's pieces as output rows."""
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(ids) // 4, doc_tokens, self.next_sequence, offset, ids
            offset += len(ids) // 4
        self.next_sequence += 1

    def place(self, piece: tuple) -> Iterator[tuple]:
        length = len(piece[3]) // 4
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        window.append(piece)
        if level + length == self.size:
            yield from self.rows(window)
        else:
            self.open[level + length].append(window)
            self.counts[level + length] += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Whole windows of a long document are final at once; its remainder is placed."""
        step, total = 4 * self.size, len(ids) // 4
        for at in range(0, len(ids), step):
            yield from self.place((doc_id, at // 4, total, ids[at : at + step]))

    def close(self) -> Iterator[tuple]:
        """Chain the pieces of windows still open, cutting at window ends, so at most one stays unfilled."""
        window, free = [], 4 * self.size
        for pieces in (w for level in self.open for w in level):
            for doc_id, start, total, ids in pieces:
                while ids:
                    part, ids = ids[:free], ids[free:]
                    window.append((doc_id, start, total, part))
                    start, free = start + len(part) // 4, free - len(part)
                    if not free:
                        yield from self.rows(window)
                        window, free = [], 4 * self.size
        if window:
            yield from self.rows(window)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, spaces: str = DROPPED) -> DataFrame:
    """Pieces of all documents of ``docs`` (doc_id, text), placed in sequences of at most ``window`` tokens.

    A document is its ids and ``end_id``; a null or empty text is the end id alone. One row per piece:
    doc_id, start and length (in the document's ids), doc_tokens, sequence_id, offset (in the
    sequence), ids (little-endian unsigned 32-bit integers). Each id lies in exactly one piece.
    Repeated rows are packed as separate documents.

    Nothing is shuffled: each task fills its own sequences, of which at most one is left unfilled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer, spaces), end_id.to_bytes(4, "little")
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        schema = pa.schema([(name, pa.int64()) for name in PIECES_SCHEMA.replace(",", "").split()[:-2:2]] + [("ids", pa.binary())])

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    yield from packer.add(doc_id, encoder(text.as_py()) + end)
            yield from packer.close()

        rows: list[tuple] = []
        for row in pieces():
            rows.append(row)
            if len(rows) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return texts(docs).mapInArrow(run, PIECES_SCHEMA)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of 2048 tokens."""
    return packed_pieces(documents(spark, folder))
