"""Removing lines that many sites repeat: notices, licences, menus.

How far a line spreads is the number of distinct sites that carry it. A HyperLogLog sketch per line
keeps that number in bounded memory and merges across tasks, however often a line occurs. Sketches
err by a few per cent, so lines estimated near the threshold are counted exactly before deciding.

The lines of a document that many sites copied spread as far, but they are its text. They always have the
same neighbours, while a notice stands between ever other ones. Short lines of common words can also meet
on many sites by chance; how often is estimated from the frequencies of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmirror.llm.components import saved
from sparkmirror.llm.corpus import documents

#: A line on this many sites is boilerplate.
SITES = 10
#: Shorter lines may spread by chance.
SHORT_CHARS = 20
#: Chance explains up to so many times the expected number, since words keep to languages and topics.
CHANCE = 10
#: Neighbouring lines are told apart by so many words next to the line, which edits elsewhere leave alone.
NEIGHBOUR_WORDS = 3

#: Sketches of 2**12 registers have a standard error of 1.6 %; five of them are checked exactly.
SKETCH_BITS = 12
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def words_in(text: Column) -> Column:
    """Runs of letters and digits in lower case; ends of the text that are none give empty ones."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def length_key(line: Column) -> Column:
    """Stands for all short lines of as many words among the counted words; its blank tells it from them."""
    return F.concat(F.lit(" "), F.size(F.array_remove(words_in(line), "")).cast("string"))


def all_parts(docs: DataFrame, short_chars: int = SHORT_CHARS) -> DataFrame:
    """Every word of ``docs`` and the length key of every short line: any_part."""
    words = docs.select(F.explode(words_in(F.col("text"))).alias("any_part")).filter("any_part != ''")
    short = docs.select(F.explode(F.split("text", "\n")).alias("content")).select(F.trim("content").alias("content"))
    short = short.filter((F.col("content") != "") & (F.length("content") < short_chars))
    return words.unionByName(short.select(length_key(F.col("content")).alias("any_part")))


def lines_of(docs: DataFrame, short_chars: int = SHORT_CHARS) -> DataFrame:
    """doc_id, text_hash, site, place, position, line (a hash), short, before and after of each line of ``docs`` but blank ones.

    ``position`` counts all lines, ``place`` those that are not blank. ``before`` and ``after`` are hashes of
    the words next to the line, null at the ends of the text. ``short`` is the line itself if it is short, else null.
    """
    split = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("position"), F.trim(line).alias("content")))
    filled = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").alias("site"), split.alias("own"))
    filled = filled.withColumn("own", F.filter("own", lambda line: line["content"] != ""))
    last = F.concat(F.array(F.lit(None).cast("string")), F.col("own.content")).alias("last")
    following = F.slice("own.content", 2, F.size("own")).alias("next")
    # The longest array, last, has one entry more than there are lines; the filter drops it.
    lines = filled.select("doc_id", "text_hash", "site", F.posexplode(F.arrays_zip("own", last, following)).alias("place", "at"))
    lines = lines.filter(F.col("at.own").isNotNull())
    short = F.when(F.length("at.own.content") < short_chars, F.col("at.own.content")).alias("short")
    before = F.when(F.col("at.last").isNotNull(), F.xxhash64(F.substring_index("at.last", " ", -NEIGHBOUR_WORDS)))
    after = F.when(F.col("at.next").isNotNull(), F.xxhash64(F.substring_index("at.next", " ", NEIGHBOUR_WORDS)))
    line = line_hash(F.col("at.own.content")).alias("line")
    own = ["doc_id", "text_hash", "site", "place", "at.own.position", line, short]
    return lines.select(*own, before.alias("before"), after.alias("after"))


def widespread_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes (``spread_line``) of the lines that at least ``sites`` distinct sites carry; null sites count for none."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    candidates = spread.filter(F.col("sites") >= sites * (1 - MARGIN)).withColumnRenamed("line", "spread_line")
    certain = candidates.filter(F.col("sites") > sites * (1 + MARGIN)).select("spread_line")
    near = candidates.filter(F.col("sites") <= sites * (1 + MARGIN)).select("spread_line")
    counted = lines.join(near, F.col("line") == F.col("spread_line")).select("spread_line", "site").distinct()
    exact = counted.groupBy("spread_line").agg(F.count("site").alias("n")).filter(F.col("n") >= sites)
    return certain.unionByName(exact.select("spread_line"))


def chance_lines(found: DataFrame, docs: DataFrame, short_chars: int = SHORT_CHARS) -> DataFrame:
    """Hashes (``by_chance``) of the short lines of ``found`` that the frequencies of their words explain.

    Of n short lines with as many words, n times the product of the words' shares in all words of ``docs``
    would be equal to the line. Lines without any word, such as rulers, always count as chance.
    """
    lines = found.filter("short is not null").groupBy("line", "short").agg(F.count_distinct("text_hash").alias("texts"))
    parts = F.concat(F.array_remove(words_in(F.col("short")), ""), F.array(length_key(F.col("short"))))
    parts = saved(lines.select("line", "texts", F.explode(parts).alias("part")), "short-lines")
    # Words of no short line are only needed for the total, so they are counted together, as null.
    wanted = parts.select(F.col("part").alias("known")).distinct()
    counted = all_parts(docs, short_chars).join(F.broadcast(wanted), F.col("any_part") == F.col("known"), "left")
    is_length = F.col("any_part").startswith(" ").alias("is_length")
    counts = saved(counted.groupBy("known", is_length).agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.filter("not is_length").agg(F.sum("n").alias("total"))
    factor = F.when(F.col("is_length"), F.log("n")).otherwise(F.log(F.col("n") / F.col("total")))
    expected = parts.join(counts, F.col("part") == F.col("known")).crossJoin(F.broadcast(total))
    expected = expected.groupBy("line", "texts").agg(F.exp(F.sum(factor)).alias("expected"))
    return expected.filter(F.col("texts") <= CHANCE * F.col("expected")).select(F.col("line").alias("by_chance"))


def varied_neighbours(found: DataFrame, sites: int = SITES) -> DataFrame:
    """For each line of ``found``, whether the lines before it and those after it vary: of_line, varies_before, varies_after.

    They vary if there are at least half as many as ``sites`` (a notice may stand first in some texts and
    last in others) and none of them has half of the texts. Equal texts count once.
    """
    sides = F.explode(F.create_map(F.lit("before"), F.col("before"), F.lit("after"), F.col("after"))).alias("side", "words")
    texts = found.select("line", "text_hash", sides).distinct().groupBy("line", "side", "words").agg(F.count(F.lit(1)).alias("n"))

    def varies(side: str) -> Column:
        known = F.when((F.col("side") == side) & F.col("words").isNotNull(), F.col("n"))
        return F.coalesce((2 * F.count(known) >= sites) & (2 * F.max(known) < F.sum(known)), F.lit(False)).alias(f"varies_{side}")

    return texts.groupBy(F.col("line").alias("of_line")).agg(varies("before"), varies("after"))


def notice_lines(found: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes (``notice``) of the widespread lines ``found`` that are no part of a copied document.

    Inner lines of a notice have the same neighbours everywhere, too. Lines that always follow each other are
    therefore one block, and a block is a notice if what stands before or after any of its lines varies.
    """
    lines = found.join(varied_neighbours(found, sites), F.col("line") == F.col("of_line"))
    # Ranges of places, not of rows: a document's repeated rows have the same places.
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("place")
    open_end = F.bool_or("varies_after").over(in_text.rangeBetween(-1, -1))
    first = F.when(F.col("varies_before") | F.coalesce(open_end, F.lit(True)), 1).otherwise(0)
    lines = lines.withColumn("first", first).withColumn("block", F.sum("first").over(in_text))
    of_block = Window.partitionBy("doc_id", "text_hash", "block")
    lines = lines.withColumn("varies", F.bool_or(F.col("varies_before") | F.col("varies_after")).over(of_block))
    return lines.filter("varies").select(F.col("line").alias("notice")).distinct()


def without_boilerplate(docs: DataFrame, sites: int = SITES, short_chars: int = SHORT_CHARS) -> DataFrame:
    """``docs`` (with doc_id, text, source) without the lines that ``sites`` distinct sources repeat.

    Columns and rows stay as they are, but for the text, and n_chars if there is one. Lines of copied
    documents stay, and so do short lines that spread by chance. Notices go whatever share of a text they
    are, so a text of nothing else becomes empty. Null and empty texts stay. Lines are compared without
    blanks around them, by a 64-bit hash.

    Only hashes, positions and short lines are shuffled to find the lines; a document's text moves once.
    """
    lines = lines_of(docs, short_chars)
    found = lines.join(widespread_lines(lines, sites), F.col("line") == F.col("spread_line"))
    found = saved(found.drop("site", "spread_line"), "widespread-lines")
    found = found.join(chance_lines(found, docs, short_chars), F.col("line") == F.col("by_chance"), "left_anti")
    cut = found.join(notice_lines(found, sites), F.col("line") == F.col("notice"))
    # Repeated rows of one document name the same positions; the set holds them once.
    removed = cut.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")).agg(
        F.collect_set("position").alias("positions")
    )
    # The whole row is one column, so none of its columns can clash with the joined ones.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("row.text") == F.col("of_text"))
    joined = rows.join(removed, same, "left")
    whole, is_cut = F.col("row.text"), F.col("positions").isNotNull()
    kept = F.filter(F.split(whole, "\n"), lambda line, at: ~F.array_contains("positions", at))
    joined = joined.withColumn("kept", F.when(is_cut, F.array_join(kept, "\n")).otherwise(whole))
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(is_cut, F.length("kept")).otherwise(F.col("row.n_chars"))
    return joined.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` without cross-site boilerplate lines."""
    return without_boilerplate(documents(spark, folder))
