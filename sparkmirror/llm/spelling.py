"""Spelling variants: words of a corpus that differ in one letter, and the common form of each.

Two words that differ by one letter agree on the first or on the last half of the shorter one. So words
are dealt by their halves, and each task indexes the words it got: their letters, with a delimiter before each
word, sorted by what follows (an FM-index). A search holds the range of ranks at which the letters
matched so far occur. It matches one half exactly and goes on over the other with one error, from the first
half to the right and from the last half to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmirror.llm.corpus import shuffle_partitions, texts
from sparkmirror.sources.workspace import saved

#: Words in one index. Its table of ranks takes about 3 KB a word.
INDEX_WORDS = 20_000

#: Shortest words that are compared. Both halves then have two letters or more.
MIN_LENGTH = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id and word of each run of Latin letters (up to U+00FF) of at least ``min_length``, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"([a-z\\u00C0-\\u00FF]{{{min_length},}})"))
    return texts(docs).select("doc_id", F.explode(runs).alias("word"))


class WordIndex:
    """FM-index over distinct words, searched from their first letter on."""

    def __init__(self, words: list[str]):
        # Searches run against the order of the text, so it holds the words backwards.
        text = "".join(["\0" + word[::-1] for word in words])
        letters, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
        self.letters = np.append(letters, 0x110000)  # the last one stands for all that do not occur
        rank, seen = codes.astype(np.int64), 1
        while rank.max() + 1 < len(rank):  # sort all rotations, comparing twice as many letters each time
            rank = np.unique(rank * len(rank) + np.roll(rank, -seen), return_inverse=True)[1]
            seen *= 2
        order = np.argsort(rank)
        before = codes[order - 1]
        table = np.zeros((len(codes) + 1, len(self.letters)), np.int32)
        table[np.arange(1, len(table)), before] = 1
        np.cumsum(table, axis=0, out=table)
        #: Rank at which a range starts or ends once a letter is added: ``ranks[old, letter]``.
        self.ranks = table + np.append(0, np.cumsum(table[-1])[:-1]).astype(np.int32)
        self.word_at = np.cumsum(codes == 0)[order[: len(words)]] - 1

    def codes(self, words: list[str]) -> np.ndarray:
        """Letters of equally long words, one row each."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        codes = np.searchsorted(self.letters, points)
        return np.where(self.letters[codes] == points, codes, len(self.letters) - 1).reshape(len(words), -1)

    def step(self, found: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """``found`` (rows: query, start, end) with a letter added to each; ranges that end up empty go."""
        query, start, end = found
        moved = np.stack([query, self.ranks[start, letters], self.ranks[end, letters]])
        return moved[:, moved[1] < moved[2]]

    def wrong(self, found: np.ndarray, letters: np.ndarray | None) -> np.ndarray:
        """``found`` with each letter added that occurs there, but for the expected ones."""
        query, start, end = found
        starts, ends = self.ranks[start], self.ranks[end]
        some = starts < ends
        some[:, 0] = False
        if letters is not None:
            some[np.arange(len(query)), letters] = False
        at, letter = np.nonzero(some)
        return np.stack([query[at], starts[at, letter], ends[at, letter]])

    def near(self, words: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) of words with one letter replaced or added.

        ``words`` are equally long. Their first ``exact`` letters must match.
        """
        codes = self.codes(words)
        length = codes.shape[1]
        count = len(words)
        found = np.stack([np.arange(count), np.zeros(count, np.int64), np.full(count, len(self.word_at))])
        replaced = added = np.empty((3, 0), np.int64)
        for i in range(exact):
            found = self.step(found, codes[found[0], i])
        for i in range(exact, length):
            wrong = self.wrong(found, codes[found[0], i])
            replaced = np.hstack([self.step(replaced, codes[replaced[0], i]), wrong])
            added = np.hstack([self.step(added, codes[added[0], i - 1]), wrong])
            found = self.step(found, codes[found[0], i])
        added = np.hstack([self.step(added, codes[added[0], length - 1]), self.wrong(found, None)])
        whole = np.hstack([replaced, added])
        query, start, _ = self.step(whole, np.zeros(whole.shape[1], np.int64))
        return query, self.word_at[start]


def near_words(words: list[str], counts: list[int], tiers: np.ndarray, backward: bool) -> Iterator[tuple[str, str, int]]:
    """(word, near word, its count) among ``words`` that share a half, for queries as long as their tier.

    A pair that shares its first half is left to the forward search.
    """
    turned = [word[::-1] for word in words] if backward else words
    lengths = np.array([len(word) for word in words])
    for start in range(0, len(words), INDEX_WORDS):
        # The same word stands in two tiers; an index needs it once.
        block = sorted({turned[i]: i for i in range(start, min(start + INDEX_WORDS, len(words)))}.items())
        index = WordIndex([word for word, _ in block])
        for length in np.unique(tiers).tolist():
            first = length // 2
            asked = np.flatnonzero((tiers == length) & (lengths == length)).tolist()
            if not asked:
                continue
            for q, t in zip(*(x.tolist() for x in index.near([turned[i] for i in asked], length - first if backward else first))):
                a, b = asked[q], block[t][1]
                if backward and words[a][:first] == words[b][:first]:
                    continue
                yield words[a], words[b], counts[b]
                if lengths[b] > length:  # of equally long words each finds the other
                    yield words[b], words[a], counts[a]


def near_pairs(counted: DataFrame) -> DataFrame:
    """word, near, near_n for all words of ``counted`` (word, n; distinct) that differ in one letter."""

    def half(tier: Column) -> Column:
        shorter = F.floor(tier / 2).cast("int")
        return F.explode(
            F.array(
                F.struct(F.lit(False).alias("backward"), F.substring("word", F.lit(1), shorter).alias("half")),
                F.struct(F.lit(True).alias("backward"), F.right("word", tier - shorter).alias("half")),
            )
        )

    length = F.char_length("word")
    tiers = F.explode(F.filter(F.array(length, length - 1), lambda tier: tier >= MIN_LENGTH))
    dealt = counted.select("word", "n", tiers.alias("tier")).select("word", "n", "tier", half(F.col("tier")).alias("part"))
    dealt = dealt.select("word", "n", "tier", "part.backward", "part.half")
    tasks = max(shuffle_partitions(counted.sparkSession), 4 * counted.count() // INDEX_WORDS + 1)
    ordered = dealt.repartition(tasks, "backward", "tier", "half").sortWithinPartitions("backward", "tier", "half")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [batch for batch in batches if batch.num_rows]
        if not kept:
            return
        rows = pa.Table.from_batches(kept)
        backward = rows["backward"].to_numpy()
        for way in (False, True):
            part = rows.slice(int((backward < way).sum()), int((backward == way).sum()))
            tiers, halves = part["tier"].to_numpy(), part["half"].to_pylist()
            start = 0
            while start < len(tiers):
                # Cut where a half ends, so that one index holds all words that share it.
                end = min(start + INDEX_WORDS, len(tiers))
                while end < len(tiers) and (tiers[end], halves[end]) == (tiers[end - 1], halves[end - 1]):
                    end += 1
                here = part.slice(start, end - start)
                found = list(near_words(here["word"].to_pylist(), here["n"].to_pylist(), tiers[start:end], way))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.int64()))]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])
                start = end

    return ordered.mapInArrow(run, "word string, near string, near_n bigint")


def roots(forms: DataFrame) -> DataFrame:
    """word and root for ``forms`` (word, form): the last word reached by following forms.

    Each round doubles the steps taken. Forms must not lead in a circle.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("next"))
        joined = reached.join(onward, F.col("root") == F.col("at"), "left")
        after = saved(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if after.filter("moved").isEmpty():
            return after.select("word", "root")
        reached = after.drop("moved")


def spelling_variants(words: DataFrame, min_count: int = 3) -> DataFrame:
    """Group the spelling variants among ``words`` (one row per occurrence, column word).

    Takes distinct words of at least five code points that occur ``min_count`` times. Two are near if one
    letter replaced, added or left out turns one into the other. Returns word, n (occurrences), n_near, form
    and form_n (the near word that occurs most, if at least twice as often; of equals the first in code-point
    order; else null) and root (the word at the end of the chain of forms, or the word itself). Null words are ignored.
    """
    counted = words.filter(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_pairs(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = counted.join(near, "word", "left")
    formed = -F.col("best.less") >= 2 * F.col("n")
    table = joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.less")).alias("form_n"),
    )
    table = saved(table, "forms")
    ends = roots(table.filter("form is not null"))
    return table.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
