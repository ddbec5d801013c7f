"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) whose result is written as Parquet and read again as
the next stage's documents, so a failure repeats one stage only. All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmirror.llm.boilerplate import without_boilerplate
from sparkmirror.llm.components import saved
from sparkmirror.llm.corpus import documents
from sparkmirror.llm.language import in_known_language
from sparkmirror.llm.near_duplicates import without_near_duplicates
from sparkmirror.llm.packing import packed_pieces


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are no text in a known language."""
    return in_known_language(docs)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources repeat out of the texts."""
    return without_boilerplate(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents left into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("known languages", known_languages),
    ("boilerplate lines", boilerplate_lines),
    ("near copies", near_copies),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns where each piece lies in the packed sequences."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
