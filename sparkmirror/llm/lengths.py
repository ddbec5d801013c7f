"""Exact token counts of a corpus, and what any context limit would keep of it.

Documents are counted by encoded length. That histogram is far smaller than the corpus, and sums over
its tail answer how many tokens there are, how long the median document is, and how many tokens stay
when every document is cut to a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmirror.llm.components import saved
from sparkmirror.llm.corpus import documents
from sparkmirror.llm.tokens import LEADING, token_ids, tokenizer_file

#: Lengths per block of the two-level sums.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str, spaces: str = LEADING) -> DataFrame:
    """Number of documents per encoded length: n_tokens, n_docs. Null and empty texts have length 0."""
    length = (F.octet_length(token_ids("text", tokenizer, spaces)) / 4).cast("bigint")
    return docs.select(length.alias("n_tokens")).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What cutting every document to a limit keeps, for each length that occurs as the limit.

    Columns: n_tokens (the limit), n_docs (documents of just that length), docs_up_to,
    docs_longer, share_up_to (a length's quantile), tokens_longer (of the documents over the limit),
    tokens_kept (total with every document cut to the limit). Between two neighbouring limits,
    tokens_kept grows by docs_longer per token, so these rows answer every limit exactly.

    Sums run inside blocks of lengths, and over one row per block.
    """
    sized = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    sized = sized.withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = sized.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum_tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("sum_tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(every).alias("all_docs"),
        F.sum("sum_tokens").over(every).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy("n_tokens")
    up_to = sized.withColumn("docs_in", F.sum("n_docs").over(inside)).withColumn("tokens_in", F.sum("tokens").over(inside))
    joined = up_to.join(blocks, F.col("block") == F.col("of_block"))
    docs_up_to, tokens_up_to = F.col("docs_before") + F.col("docs_in"), F.col("tokens_before") + F.col("tokens_in")
    longer = F.col("all_docs") - docs_up_to
    return joined.select(
        "n_tokens",
        "n_docs",
        docs_up_to.alias("docs_up_to"),
        longer.alias("docs_longer"),
        (docs_up_to / F.col("all_docs")).alias("share_up_to"),
        (F.col("all_tokens") - tokens_up_to).alias("tokens_longer"),
        (tokens_up_to + F.col("n_tokens") * longer).alias("tokens_kept"),
    )


def tokens_within(limits: DataFrame, context: int) -> DataFrame:
    """One row: the total tokens left when every document is cut to ``context`` tokens (0 for no documents)."""
    below = limits.filter(F.col("n_tokens") <= context)
    at = below.agg(F.max(F.struct("n_tokens", "tokens_kept", "docs_longer")).alias("at"))
    # Below the shortest document, every document is cut to the limit.
    fewest = limits.agg(F.max(F.col("docs_up_to") + F.col("docs_longer")).alias("docs"))
    kept = F.col("at.tokens_kept") + (context - F.col("at.n_tokens")) * F.col("at.docs_longer")
    return at.select(F.coalesce(kept, fewest.scalar() * context, F.lit(0)).cast("bigint").alias("tokens"))


def token_length_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Exact length distribution of all documents, and the tokens each context limit would keep."""
    # Written once, since the sums read the histogram twice.
    histogram = saved(length_histogram(documents(spark, folder), tokenizer_file("byte_bpe_50k.json")), "lengths")
    return context_limits(histogram)


#: The same sums over a table ``lengths`` of one row per document (n_tokens).
CONTEXT_LIMITS_SQL = """
WITH h AS (SELECT n_tokens, count(*) AS n_docs FROM lengths GROUP BY n_tokens)
SELECT n_tokens, n_docs,
  (SELECT count(*) FROM lengths l WHERE l.n_tokens <= h.n_tokens) AS docs_up_to,
  (SELECT count(*) FROM lengths l WHERE l.n_tokens > h.n_tokens) AS docs_longer,
  (SELECT avg(CASE WHEN l.n_tokens <= h.n_tokens THEN 1.0 ELSE 0.0 END) FROM lengths l) AS share_up_to,
  (SELECT coalesce(sum(l.n_tokens), 0) FROM lengths l WHERE l.n_tokens > h.n_tokens) AS tokens_longer,
  (SELECT sum(least(l.n_tokens, h.n_tokens)) FROM lengths l) AS tokens_kept
FROM h
"""
