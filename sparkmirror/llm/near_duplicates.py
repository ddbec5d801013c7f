"""Groups of nearly equal documents, by MinHash candidates that are confirmed on full texts.

One permutation of the shingle hashes fills all bins of a signature; empty bins copy a filled one chosen
by a fixed hash, which keeps bins comparable between documents. Documents that agree on a whole
band of bins share a bucket. Within a bucket documents are only compared with a few centres, so the
comparisons grow with the number of documents in it and not with its square. Documents that still
share a bucket with another group are then joined on their rarest shingles, which finds every link left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmirror.llm.components import components, saved
from sparkmirror.llm.corpus import documents, texts
from sparkmirror.llm.tokens import WordMemo

#: 36 bands of 7 bins find a pair of similarity 0.85 with a chance of 0.999999.
BANDS, BINS_PER_BAND = 36, 7
BINS = BANDS * BINS_PER_BAND
_EDGES = np.array([i * 2**64 // BINS for i in range(BINS)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)

#: For each try, the bin that an empty bin looks at.
TRIES = 64
_LOOKUP = np.random.default_rng(1).integers(0, BINS, (64 * TRIES, BINS))

#: Documents of a bucket that all its others are compared with.
CENTRES = 2

#: Shingle frequencies are told apart by this many leading bits of their hashes.
COUNT_BITS = 18

ROWS_PER_BATCH = 500


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def shingles(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``length`` words; fewer words are one shingle, no words none."""
    if len(words) < length:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(length))))


@cache
def word_hashes() -> WordMemo:
    """64-bit hashes of words, remembered per Python worker."""
    return WordMemo(xxhash.xxh3_64_intdigest, 100_000)


def shingle_hashes(words: list[bytes], length: int, memo: WordMemo) -> np.ndarray:
    """Ascending distinct 64-bit hashes of the shingles."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([memo[w] for w in words], np.uint64)
    runs = max(1, len(words) - length + 1)
    total = np.full(runs, len(words) if len(words) < length else length, np.uint64)
    for i in range(min(length, len(words))):
        total = mixed(total * _MIX[2] + hashes[i : i + runs])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, with empty bins filled from others."""
    at = np.searchsorted(hashes, _EDGES)
    ends = np.append(at[1:], len(hashes))
    filled = at < ends
    values = hashes[np.minimum(at, len(hashes) - 1)]
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for start in range(0, len(_LOOKUP), TRIES):
        if not len(empty):
            break
        looked = _LOOKUP[start : start + TRIES, empty]
        hit = filled[looked]
        source[empty] = looked[hit.argmax(0), np.arange(len(empty))]
        empty = empty[~hit.any(0)]
    source[empty] = np.flatnonzero(filled)[0]
    return values[source]


def band_keys(hashes: np.ndarray) -> list[int]:
    """One signed 64-bit bucket number per band."""
    bins = signature(hashes).reshape(BANDS, BINS_PER_BAND)
    key = mixed(np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX[2])
    for i in range(BINS_PER_BAND):
        key = mixed(key * _MIX[2] + bins[:, i])
    return key.view(np.int64).tolist()


SIGNED_SCHEMA = "doc_id bigint, n_shingles bigint, set_id binary, buckets array<bigint>"


def signed(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal shingle sets) and buckets of each document.

    Sets so small that one differing shingle ends the similarity have no buckets.
    """
    smallest = -(-percent // (100 - percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    hashes = shingle_hashes(words_of(text.as_py()), length, memo)
                    set_id = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None
                    rows.append((doc_id, len(hashes), set_id, band_keys(hashes) if len(hashes) >= smallest else []))
                names = ["doc_id", "n_shingles", "set_id", "buckets"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return texts(docs).mapInArrow(run, SIGNED_SCHEMA)


def star_pairs(live: DataFrame, centres: int = CENTRES) -> DataFrame:
    """Pairs (centre, node) for the buckets of ``live`` (bucket, node, others).

    A bucket's centres are the documents that meet most others over all their buckets: of a text and
    its edited copies that is the text, to which the copies are closest. The further centres find
    links between copies that share edits.
    """
    met = live.groupBy("node").agg(F.sum("others").alias("met")).withColumnRenamed("node", "met_node")
    ranked = live.join(met, F.col("node") == F.col("met_node"))
    ranked = ranked.select("bucket", F.struct("met", (-F.col("node")).alias("id")).alias("rank"))
    best = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("rank")))
    stars = ranked.withColumn("place", best).filter(F.col("place") <= centres)
    stars = stars.select(F.col("bucket").alias("of_bucket"), F.col("rank").alias("top"))
    pairs = ranked.join(stars, (F.col("bucket") == F.col("of_bucket")) & (F.col("top") > F.col("rank")))
    return pairs.select((-F.col("top.id")).alias("centre"), (-F.col("rank.id")).alias("node")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) of ``pairs`` (centre, node) whose full shingle sets are at least ``percent`` alike."""
    of_node = texts(docs).select(F.col("doc_id").alias("node_id"), F.col("text").alias("node_text"))
    of_centre = texts(docs).select(F.col("doc_id").alias("centre_id"), F.col("text").alias("centre_text"))
    with_texts = pairs.join(of_node, F.col("node") == F.col("node_id")).join(of_centre, F.col("centre") == F.col("centre_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, set()
        for batch in batches:
            links = []
            for centre, node, centre_text, node_text in zip(*(batch[i] for i in range(4))):
                if centre.as_py() != last:
                    last, of_last = centre.as_py(), shingles(words_of(centre_text.as_py()), length)
                own = shingles(words_of(node_text.as_py()), length)
                both = len(own & of_last)
                if 100 * both >= percent * (len(own) + len(of_last) - both):
                    links.append((last, node.as_py()))
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return with_texts.select("centre", "node", "centre_text", "node_text").mapInArrow(run, "a bigint, b bigint")


def unsettled(live: DataFrame, found: DataFrame) -> DataFrame:
    """node and group of the documents that share a bucket with a document of another group."""
    known = found.select(F.col("node").alias("known"), "component")
    grouped = live.join(known, F.col("node") == F.col("known"), "left")
    grouped = grouped.select("bucket", "node", F.coalesce("component", "node").alias("group"))
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    mixed_buckets = mixed_buckets.filter("low < high").select(F.col("bucket").alias("mixed"))
    return grouped.join(mixed_buckets, F.col("bucket") == F.col("mixed")).select("node", "group").distinct()


def rare_shingle_pairs(nodes: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """All pairs (centre, node) of ``nodes`` (node, group) in different groups that can be similar enough.

    With shingles in one common order, two sets that overlap by ``percent`` share one among the first
    few of each. The order puts rare shingles first, so few documents meet. It comes from counts of
    hash ranges: their number is fixed, and only the order's quality depends on them, never the result.
    """
    own = texts(docs).withColumnRenamed("doc_id", "own_id")
    placed = saved(nodes.join(own, F.col("node") == F.col("own_id")).select("node", "group", "text"), "unsettled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total = word_hashes(), np.zeros(2**COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                hashes = shingle_hashes(words_of(text.as_py()), length, memo)
                np.add.at(total, hashes >> np.uint64(64 - COUNT_BITS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["range", "n"])

    counted = placed.select("text").mapInArrow(count, "range bigint, n bigint").groupBy("range").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most 2**18 rows
    totals = np.zeros(2**COUNT_BITS, np.int64)
    totals[table["range"]] = table["n"]
    frequency = docs.sparkSession.sparkContext.broadcast(totals)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for batch in batches:
            for node, group, text in zip(batch["node"].to_pylist(), batch["group"].to_pylist(), batch["text"]):
                hashes = shingle_hashes(words_of(text.as_py()), length, memo)
                size = len(hashes)
                first = size - -(-percent * size // 100) + 1
                order = np.lexsort((hashes, frequency.value[hashes >> np.uint64(64 - COUNT_BITS)]))[:first]
                columns = [hashes[order].view(np.int64), np.full(len(order), node), np.full(len(order), group)]
                columns += [np.full(len(order), size), size - np.arange(len(order))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "node", "group", "size", "rest"])

    schema = "shingle bigint, node bigint, group bigint, size bigint, rest bigint"
    firsts = saved(placed.mapInArrow(first_shingles, schema), "first-shingles")
    # Of a shingle's documents, those outside its largest group meet all others; one group alone meets nobody.
    groups = firsts.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("top"), F.count(F.lit(1)).alias("groups"))
    largest = largest.filter("groups > 1").select(F.col("shingle").alias("met"), F.col("top.group").alias("largest"))
    shared = firsts.join(largest, F.col("shingle") == F.col("met")).drop("met")
    outside = shared.filter(F.col("group") != F.col("largest")).select(*[F.col(c).alias(f"o_{c}") for c in firsts.columns])
    needed = F.lit(percent) * (F.col("size") + F.col("o_size"))
    can_link = (
        (F.col("shingle") == F.col("o_shingle"))
        & (F.col("group") != F.col("o_group"))
        & (F.least("rest", "o_rest") * (100 + percent) >= needed)
    )
    pairs = shared.join(outside, can_link)
    return pairs.select(F.least("node", "o_node").alias("centre"), F.greatest("node", "o_node").alias("node")).distinct()


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents of ``docs`` (doc_id, text) linked by nearly equal sets of word shingles.

    Two documents are linked if their distinct ``length``-word shingles overlap by ``percent`` of their
    union. Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether that is the document itself) for every row. Null and wordless texts have no shingle and stay alone.
    """
    documents_signed = saved(signed(docs, length, percent), "signatures")
    classes = documents_signed.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    classes = saved(classes.withColumnRenamed("set_id", "class_set"), "classes")
    firsts = documents_signed.join(classes, (F.col("set_id") == F.col("class_set")) & (F.col("doc_id") == F.col("class_id")))
    rows = firsts.select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket"))
    sizes = rows.groupBy("bucket").agg((F.count(F.lit(1)) - 1).alias("others")).filter("others > 0")
    live = rows.join(sizes.withColumnRenamed("bucket", "full"), F.col("bucket") == F.col("full"))
    live = saved(live.select("bucket", "node", "others"), "buckets")
    links = saved(confirmed(star_pairs(live), docs, length, percent), "links")
    nodes = unsettled(live, components(links))
    further = confirmed(rare_shingle_pairs(nodes, docs, length, percent), docs, length, percent)
    found = components(links.unionByName(further))
    grouped = classes.join(found, F.col("class_id") == F.col("node"), "left")
    grouped = grouped.select("class_set", F.coalesce("component", "class_id").alias("group_id"))
    joined = documents_signed.join(grouped, F.col("set_id") == F.col("class_set"), "left")
    component = F.coalesce("group_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``folder``: three-word shingles, 85 % alike."""
    return near_duplicates(documents(spark, folder), length=3, percent=85)


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for those whose group has a document of smaller doc_id."""
    groups = near_duplicates(docs, length, percent)
    copies = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")
