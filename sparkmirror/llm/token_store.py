"""A token store in ORC: documents' token ids in ascending doc_id order.

ORC keeps integers in run-length encoded stripes with an index every 10,000 rows. Each slice of the
doc_id range is one file or more, so stripes are read in parallel, and a lookup by doc_id skips files,
stripes and row groups by their minima, maxima and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.llm.corpus import documents, running_offsets, shuffle_partitions, slice_bounds, texts, with_slice
from sparkmirror.llm.tokens import LEADING, text_encoder, tokenizer_file
from sparkmirror.sources.workspace import new_folder

#: Appended to every document.
END_ID = 2

#: Documents handed to Spark at a time while encoding.
ROWS_PER_BATCH = 500

STORE_SCHEMA = "doc_id bigint, slice int, start_in_slice bigint, n_tokens bigint, ids array<int>"


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, spaces: str = LEADING
) -> None:
    """Encode every document of ``docs`` (doc_id, text), append ``end_id``, and write the store to ``path``.

    A null text counts as empty and yields the end id alone. Repeated doc_ids are kept as separate
    rows, ordered by text. The text is shuffled once; a lost executor repeats only its own slices.
    """
    slices = shuffle_partitions(docs.sparkSession)
    placed = with_slice(texts(docs), slice_bounds(docs, slices))
    ordered = placed.repartitionById(slices, F.col("slice")).sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, end = text_encoder(tokenizer, spaces), 0, end_id.to_bytes(4, "little")
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                ids = [encoder(text) + end for text in batch["text"].to_pylist()]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(lengths)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                arrays = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)
                starts = pa.array(start + ends - lengths)
                columns = [batch["doc_id"], batch["slice"], starts, pa.array(lengths), arrays]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "slice", "start_in_slice", "n_tokens", "ids"])
                start += int(ends[-1])

    rows = ordered.mapInArrow(encode, STORE_SCHEMA)
    rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    A filter on doc_id reaches the files. The offsets come from one row per slice.
    """
    stored = spark.read.schema(STORE_SCHEMA).orc(path)
    totals = stored.groupBy("slice").agg(F.sum("n_tokens").alias("total"))
    offsets = running_offsets(totals, "slice", "total", "before")
    # One row per slice of the store, so its size is bounded by the number of slices.
    placed = stored.join(F.broadcast(offsets), "slice")
    return placed.select("doc_id", (F.col("before") + F.col("start_in_slice")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a freshly written token store, with a checksum of its ids read back."""
    path = new_folder(spark, "token-store")
    write_token_store(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
