"""Spreading documents over shards through a fixed number of virtual slots.

A document's slot depends on its id alone and never changes. A small table maps slots to shards. It is
built from the bytes in each slot, so shards come out about equal, and rebalancing edits the map: only
the documents of the slots that change shard have to move. Each edit is a new version of the map.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmirror.llm.corpus import crc32_text, documents

SLOTS = 4096
SHARDS = 8

MAP_SCHEMA = "version int, slot int, shard int"


def with_slot(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1; 1 for a null text), text_crc32 and virtual_slot."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        crc32_text("text").alias("text_crc32"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(slotted: DataFrame) -> dict[int, int]:
    """Bytes per slot; at most one number per virtual slot reaches the driver."""
    return {r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def balanced_map(sizes: dict[int, int], shards: int = SHARDS, slots: int = SLOTS) -> list[int]:
    """Shard of each slot: the largest slot goes first, each to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    of_slot = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        of_slot[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return of_slot


def rebalanced(of_slot: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """``of_slot`` edited for ``shards`` shards and new sizes, moving few slots.

    Slots of shards that no longer exist move first. Then the fullest shard hands its largest slot that
    still helps to the emptiest one, until no move narrows the gap.
    """
    edited = list(of_slot)
    held: list[list[int]] = [[] for _ in range(shards)]
    loads = [0] * shards
    for slot, shard in enumerate(of_slot):
        if shard < shards:
            held[shard].append(slot)
            loads[shard] += sizes.get(slot, 0)
    homeless = [s for s, shard in enumerate(of_slot) if shard >= shards]
    for slot in sorted(homeless, key=lambda s: -sizes.get(s, 0)):
        to = loads.index(min(loads))
        edited[slot] = to
        held[to].append(slot)
        loads[to] += sizes.get(slot, 0)
    while True:
        full, low = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[low]
        movable = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[low].append(slot)
        loads[full] -= sizes[slot]
        loads[low] += sizes[slot]
        edited[slot] = low


def save_map(spark: SparkSession, path: str, version: int, of_slot: list[int]) -> None:
    """Add one version of a slot map to the table at ``path``."""
    rows = [(version, slot, shard) for slot, shard in enumerate(of_slot)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """A version of the slot map at ``path``, by default the newest, and its number."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    rows = stored.filter(F.col("version") == version).orderBy("slot").collect()
    return version, [r["shard"] for r in rows]


def assign(slotted: DataFrame, of_slot: list[int]) -> DataFrame:
    """``slotted`` plus its shard and ``position``: the row's gapless number within the shard, from 0.

    Rows are numbered inside their virtual slot, and slots follow each other within a shard.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
    shard_of = slotted.sparkSession.createDataFrame(list(enumerate(of_slot)), "in_slot int, shard int")
    before = Window.partitionBy("shard").orderBy("in_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.join(shard_of, F.col("virtual_slot") == F.col("in_slot"))
    placed = placed.select("in_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = slotted.withColumn("inside", inside)
    # One row per virtual slot is broadcast.
    joined = numbered.join(F.broadcast(placed), F.col("virtual_slot") == F.col("in_slot"))
    return joined.withColumn("position", (F.col("first") + F.col("inside")).cast("bigint")).drop("in_slot", "first", "inside")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` over 8 shards of nearly equal bytes."""
    slotted = with_slot(documents(spark, folder))
    placed = assign(slotted, balanced_map(slot_sizes(slotted)))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
