"""Language identification with one Bloom filter per language, stored side by side.

Each slot of the table holds a bit per language. Looking up an n-gram reads the slots of its two hashes
and keeps the bits set in both: all languages that use the n-gram, in one step. A text's language is
the one with most hits, after subtracting the hits its filter would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.llm.corpus import documents

#: A filter has 2**20 slots.
SLOT_BITS = 20
#: Odd multipliers of the two hashes, below 2**31.
MULTIPLIERS = (0x1E3779B1, 0x05EBCA77)
#: Labelled documents per language that training reads at most, about.
TRAINING_DOCS = 3000
#: An n-gram belongs to a language that uses it at least this often, relative to the language using it most.
USED = 0.3
#: N-grams rarer than this in all languages are left out.
RAREST = 2e-6

UNKNOWN = "und"

#: Bytes as they are compared: ASCII letters and parts of other characters stay, the rest are blanks.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_BLANK = int.from_bytes(b"    ", "little")
_LETTER = regex.compile(r"\p{L}")


def ngrams(text: str) -> np.ndarray:
    """Every run of four bytes of the lower-cased text, as 32-bit numbers, without runs of blanks."""
    data = b" " + text.lower().encode().translate(_LETTERS) + b"   "
    grams = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    return grams[grams != _BLANK]


def slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in MULTIPLIERS]


@dataclass
class LanguageFilters:
    """``planes[i]`` holds, per slot, the bits of languages 8 i to 8 i + 7."""

    languages: list[str]
    planes: np.ndarray
    by_chance: np.ndarray = field(init=False)

    def __post_init__(self):
        bits = np.unpackbits(self.planes, axis=0, bitorder="little")[: len(self.languages)]
        self.by_chance = bits.mean(axis=1) ** len(MULTIPLIERS)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Number of ``grams`` found in each language's filter."""
        first, second = slots(grams)
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        found = [np.bincount(plane[first] & plane[second], minlength=256) @ bits for plane in self.planes]
        return np.concatenate(found)[: len(self.languages)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and the share of n-grams it explains. ``und`` and 0 without a letter or a language."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        grams = ngrams(text)
        shares = (self.hits(grams) / len(grams) - self.by_chance) / (1 - self.by_chance)
        best = int(shares.argmax())
        return self.languages[best], float(min(max(shares[best], 0.0), 1.0))


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageFilters:
    """Filters from ``labelled`` (doc_id, text, lang); rows with a null lang or text are ignored.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of doc_id. Only
    the filter's slots reach the driver, at most 2**20 of them however large the corpus is.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilters([], np.zeros((1, 2**SLOT_BITS), np.uint8))
    parts = 1_000_000
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, int(parts * min(1, docs_per_language / counts[k])))])
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(lang, []).append(ngrams(text))
            for lang, grams in by_language.items():
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                columns = [pa.array([languages.index(lang)] * len(found), pa.int32()), found.astype(np.int64), n.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["of", "gram", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "of int, gram bigint, n bigint")
    counted = counted.groupBy("gram", "of").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("of").agg(F.sum("n").alias("total")).withColumnRenamed("of", "total_of")
    rates = counted.join(F.broadcast(totals), F.col("of") == F.col("total_of"))  # one row per language
    rates = rates.select("gram", F.struct((F.col("n") / F.col("total")).alias("rate"), "of").alias("use"))
    uses = rates.groupBy("gram").agg(F.collect_list("use").alias("uses"), F.max("use.rate").alias("most"))
    uses = uses.filter(F.col("most") >= RAREST)
    kept = F.filter("uses", lambda use: use["rate"] >= USED * F.col("most"))
    set_bits = uses.select("gram", F.explode(kept).alias("use")).select("gram", F.col("use.of").alias("of"))
    hashes = [F.shiftright((F.col("gram") * m).bitwiseAND(2**32 - 1), 32 - SLOT_BITS) for m in MULTIPLIERS]
    placed = set_bits.select(F.explode(F.array(*hashes)).alias("slot"), "of")
    filled = placed.groupBy("slot", F.floor(F.col("of") / 8).cast("int").alias("plane")).agg(F.expr("bit_or(shiftleft(1, of % 8))").alias("bits"))
    table = filled.toPandas()
    planes = np.zeros(((len(languages) + 7) // 8, 2**SLOT_BITS), np.uint8)
    planes[table["plane"], table["slot"]] = table["bits"]
    return LanguageFilters(languages, planes)


def predict(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> Column:
    """Column for ``docs``: a struct of lang_pred and score, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # of fixed size

    @F.arrow_udf("lang_pred string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        languages, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
        return pa.StructArray.from_arrays([languages, scores], names=["lang_pred", "score"])

    return run(F.col(text))


def held_out() -> Column:
    """A fifth of the documents, by the CRC-32 of the doc_id's digits; never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the documents kept out of training marked."""
    docs = documents(spark, folder)
    filters = train(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predict(docs, filters).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


#: Documents whose best language explains less than this share of their n-grams are no text in a known language.
LEAST_SCORE = 0.2


def in_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` that are text in one of the languages its ``lang`` column names.

    Rows without a letter, null texts, and texts that no language explains are left out. Without a
    single labelled row there is nothing to tell them by, and every row stays.
    """
    filters = train(docs.filter(~held_out()))
    return docs.filter(predict(docs, filters)["score"] >= least_score) if filters.languages else docs
