"""Reading documents and cutting them into ordered slices."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id`` and ``text`` of ``docs``, with null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_bounds(docs: DataFrame, slices: int) -> list[float]:
    """Ascending doc_ids that cut ``docs`` into at most ``slices`` ranges of about equal row counts.

    Only the id column is read. The driver gets one number per slice.
    """
    cuts = [i / slices for i in range(1, slices)]
    found = docs.select(F.col("doc_id").cast("double").alias("doc_id")).approxQuantile("doc_id", cuts, 0.2 / slices)
    return sorted(set(found))


def with_slice(docs: DataFrame, bounds: list[float], name: str = "slice") -> DataFrame:
    """``docs`` plus the int number of the range its doc_id falls in; a null doc_id goes to slice 0."""
    if not bounds:
        return docs.withColumn(name, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_slice", handleInvalid="keep")
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    return cut.transform(keyed).withColumn(name, F.col("_slice").cast("int")).drop("_key", "_slice")


def running_offsets(totals: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, the sum of ``value`` over all smaller keys.

    ``totals`` has one row per slice or block, never one per document, so one task can add it up.
    """
    from pyspark.sql import Window

    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(key, F.coalesce(F.sum(value).over(before), F.lit(0)).cast("bigint").alias(name))


def crc32_text(column: str) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes of a string column."""
    return F.crc32(F.encode(F.col(column), "UTF-8"))
