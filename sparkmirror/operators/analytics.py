"""Aggregations over the events and profile tables.

Everything here is built from Spark's own aggregates, windows and sorts. Counts and sums are
combined map-side before the shuffle, so a hot key (one user holding a large share of the rows)
reduces to one partial row per task instead of sending its rows to a single reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.functions.dates import day_partition, utc_date
from sparkmirror.functions.rows import with_positions
from sparkmirror.functions.text import lower_clean
from sparkmirror.sources.workspace import saved, shared_root

ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def with_row_order(df: DataFrame) -> DataFrame:
    """``df`` (a file scan) plus its storage order: file path and row index within the file."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ROW_FILE),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )


def count_rows(df: DataFrame, predicates: Mapping[str, Column] | None = None) -> DataFrame:
    """One row: ``rows`` (all, duplicates included) plus one count per named predicate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, pred in (predicates or {}).items():
        aggs.append(F.count(F.when(pred, F.lit(1))).alias(name))
    return df.agg(*aggs)


def revenue_summary(
    df: DataFrame, country: str, as_of: dt.datetime, days: int = 7, revenue: str = "revenue_usd"
) -> DataFrame:
    """Rows of ``country`` with event_time after ``as_of - days``: count, revenue count, mean, total.

    Null revenue is counted as a row but neither averaged nor summed.
    """
    since = as_of - dt.timedelta(days=days)
    sel = df.filter((F.col("country") == country) & (F.col("event_time") > F.lit(since)))
    return sel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(revenue).alias("revenue_rows"),
        F.avg(revenue).alias("avg_revenue"),
        F.sum(revenue).alias("total_revenue"),
    )


def select_where(df: DataFrame, columns: Sequence[str], predicate: Column) -> DataFrame:
    """Columns of the rows where ``predicate`` is true (null counts as false)."""
    return df.filter(predicate).select(*columns)


def exact_distinct(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group: exact distinct count of ``col`` as ``users`` and the row count as ``rows``."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias("users"), F.count(F.lit(1)).alias("rows"))


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog++ estimate of the distinct count of ``col`` (``users_est``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias("users_est"))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, fractions: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles (values present in the group).

    The rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col(col), list(fractions), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def latest_version(df: DataFrame, key: Sequence[str], version: str, order: Sequence[str] = ()) -> DataFrame:
    """Newest row per key: highest ``version``, ties broken by the largest ``order`` values.

    A single hash aggregate with ``max_by``: partial results per task, so a key holding many
    versions never gathers its rows in one place.
    """
    payload = [c for c in df.columns if c not in order]
    rank = F.struct(F.col(version), *[F.col(c) for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), rank)
    return df.groupBy(*key).agg(best.alias("_best")).select("_best.*")


def top_share(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows (ties by smaller key): rank, key, rows and share of all rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(key),
        F.col("rows"),
        (F.col("rows") / total.scalar()).cast("double").alias("share"),
    )


def daily_active_users(df: DataFrame) -> DataFrame:
    """Per normalised app and UTC day: distinct users and distinct paying users."""
    app = lower_clean(F.col("app_id"))
    paying = (lower_clean(F.col("event_type")) == "purchase") & (F.col("revenue_usd") > 0)
    rows = df.select(
        app.alias("app"), utc_date(F.col("event_time")).alias("day"), "user_id", paying.alias("_paying")
    ).filter(F.col("app") != "")
    return rows.groupBy("app", "day").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("_paying"), F.col("user_id"))).alias("paying_users"),
    )


def revenue_by_app_day(df: DataFrame, key: Sequence[str] = ("batch_id", "row_no")) -> DataFrame:
    """Daily purchase revenue per normalised app, each sent row counted once.

    Retried copies are identical, so the purchase filter runs before deduplication and only
    purchases are shuffled.
    """
    app = lower_clean(F.col("app_id"))
    event = lower_clean(F.col("event_type"))
    purchases = df.filter((event == "purchase") & F.col("revenue_usd").isNotNull()).select(
        *key, app.alias("app"), utc_date(F.col("event_time")).alias("day"), "revenue_usd"
    ).filter(F.col("app") != "")
    once = purchases.dropDuplicates(list(key))
    return once.groupBy("app", "day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue_usd").cast(T.DecimalType(20, 2)).alias("revenue"),
        F.count(F.when(F.col("revenue_usd") < 0, F.lit(1))).alias("refunds"),
    )


def session_summary(df: DataFrame, key: Sequence[str] = ("batch_id", "row_no")) -> DataFrame:
    """Per normalised session: smallest user id, events, first and last event time, span, revenue."""
    session = lower_clean(F.col("session_id"))
    rows = df.select(*key, session.alias("session"), "user_id", "event_time", "revenue_usd").filter(
        F.col("session") != ""
    )
    once = rows.dropDuplicates(list(key))
    agg = once.groupBy("session").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.sum("revenue_usd").cast(T.DecimalType(20, 2)).alias("revenue"),
    )
    return agg.select(
        "session",
        "user_id",
        "events",
        "started_at",
        "ended_at",
        (F.unix_seconds("ended_at") - F.unix_seconds("started_at")).alias("duration_s"),
        "revenue",
    )


# Lateness bands, in seconds between event_time and ingested_at (upper bounds inclusive).
LATENESS_BANDS = (("seconds", 60), ("hours", 86_400), ("days", 2_592_000))


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """Rows and largest lag per UTC ingestion day and lateness band."""
    lag = F.unix_seconds("ingested_at") - F.unix_seconds("event_time")
    band = F.when(F.col("lag_s") < 0, F.lit("future"))
    for name, upper in LATENESS_BANDS:
        band = band.when(F.col("lag_s") <= upper, F.lit(name))
    band = band.otherwise(F.lit("stale"))
    rows = df.select(utc_date(F.col("ingested_at")).alias("ingest_day"), lag.alias("lag_s"))
    return rows.withColumn("band", band).groupBy("ingest_day", "band").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_s").alias("max_lag_s")
    )


def hash_sort(df: DataFrame, col: str) -> DataFrame:
    """All rows sorted by a 64-bit hash ``h`` of ``col``, numbered by ``pos`` from 1.

    The range-partitioned sort is checkpointed (reliably, in the shared checkpoint folder) so the
    numbering pass reads exactly the order that was produced, even after an executor loss. Rows
    with equal ``h`` (one busy or empty value of ``col``) are ordered by a hash of the whole row,
    so the range partitioner can split them over several tasks.
    """
    spark = df.sparkSession
    from sparkmirror.functions.hashing import row_hash_signed
    shared_root(spark)
    keyed = df.withColumn("h", F.xxhash64(F.col(col))).withColumn("_tie", row_hash_signed(df))
    sorted_df = keyed.orderBy("h", "_tie").drop("_tie").checkpoint(eager=True)
    numbered = with_positions(sorted_df)
    return numbered.select("pos", "h", *df.columns)


def value_periods(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, version: str
) -> DataFrame:
    """Gaps-and-islands: per key, runs of consecutive rows (by ``order``) with the same ``value``.

    One row per run: ``period_no`` (from 1 within the key), ``value``, ``from_version``,
    ``to_version``, ``versions`` and ``is_current`` (the key's last run).

    ``order`` starts with ``version``; rows equal in all of it must agree in ``value``. Rows are cut
    into ranges of key and order first, so a key with a large share of the rows spreads over several
    tasks. Runs are numbered within each range, then shifted by the runs of the key's earlier ranges.
    """
    key, order = list(key), list(order)
    ranges = df.select(*dict.fromkeys([*key, *order, value, version])).repartitionByRange(*key, *order)
    rows = saved(ranges.withColumn("_range", F.spark_partition_id()), "period-ranges")

    in_range = Window.partitionBy(*key, "_range").orderBy(*order)
    changed = (F.row_number().over(in_range) > 1) & ~F.lag(value).over(in_range).eqNullSafe(F.col(value))
    rows = rows.withColumn("_changed", changed.cast("bigint"))
    rows = rows.withColumn("_run", F.sum("_changed").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))

    place = F.struct(*order)
    edges = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in key], F.col("_range").alias("_of_range")).agg(
        F.min_by(value, place).alias("_first"), F.max_by(value, place).alias("_last"), F.sum("_changed").alias("_changes")
    )
    of_key = Window.partitionBy(*[f"_of_{k}" for k in key])
    by_range = of_key.orderBy("_of_range")
    opens = (F.row_number().over(by_range) == 1) | ~F.lag("_last").over(by_range).eqNullSafe(F.col("_first"))
    edges = edges.withColumn("_runs", F.col("_changes") + opens.cast("bigint"))
    so_far = F.sum("_runs").over(by_range.rowsBetween(Window.unboundedPreceding, 0))
    edges = edges.withColumn("_start", so_far - F.col("_changes")).withColumn("_all", F.sum("_runs").over(of_key))

    same = F.col("_range") == F.col("_of_range")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    numbered = rows.join(edges, same).withColumn("period_no", F.col("_start") + F.col("_run"))
    return numbered.groupBy(*key, "period_no").agg(
        F.min(value).alias(value),
        F.min(version).alias("from_version"),
        F.max(version).alias("to_version"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.col("period_no") == F.col("_all")).alias("is_current"),
    )


def with_player_state(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """``events`` plus level, profile_country and version of the player's profile at ``event_time``.

    The profile is the row of highest version among those last seen by then; of equal ones the latest seen,
    of the highest level, and of the last country. All three are null where there is none. Players are equal
    in app_id and user_id, which must not be null.

    Events and profile rows are put in order by player and day, so a player with very many of them is spread over
    as many tasks as days. What held at the end of the days before comes from one row per player and day.
    """
    player = ["app_id", "user_id"]
    state = F.struct("version", "last_seen", "level", "country")
    known = profiles.select(*player, F.col("last_seen").alias("at"), state.alias("state"))
    rows = events.select(*player, F.col("event_time").alias("at"), F.struct(*events.columns).alias("event"))
    rows = rows.unionByName(known, allowMissingColumns=True).withColumn("day", day_partition(F.col("at")))
    # Rows of the same instant count, so the frame goes by time and not by row.
    today = F.max("state").over(Window.partitionBy(*player, "day").orderBy("at"))
    per_day = rows.groupBy(*player, "day").agg(F.max("state").alias("state"))
    before = Window.partitionBy(*player).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select(*player, "day", F.max("state").over(before).alias("carried")).filter("carried is not null")
    stated = rows.withColumn("today", today).filter("event is not null").join(carried, [*player, "day"], "left")
    best = stated.select("event.*", F.greatest("today", "carried").alias("best"))
    return best.select(*events.columns, "best.level", F.col("best.country").alias("profile_country"), "best.version")
