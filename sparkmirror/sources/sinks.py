"""File sinks: CSV and TSV exports, and the sharded write.

Exports are written by all tasks in parallel as headerless parts, then joined into the single
file the consumer expects (metadata-only on HDFS, a streamed copy elsewhere), so no task has to
hold the whole table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.functions.dates import utc_text
from sparkmirror.functions.hashing import row_hash_signed
from sparkmirror.functions.rows import with_positions
from sparkmirror.sources import fs
from sparkmirror.sources.tables import Table, has_few_files
from sparkmirror.sources.workspace import saved

_EMPTY_MARK = "\u0001"
# Values keep their surrounding blanks: Spark's CSV writer trims them unless told not to.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def json_object(m: Column) -> Column:
    """A string map as a JSON object with keys in ascending order (``{}`` when empty)."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(m))))


def _timestamp_text(c: Column, zone: str) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss``, with microseconds only when they are not zero."""
    whole = utc_text(c, zone)
    frac = utc_text(c, zone, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.unix_micros(c) % 1_000_000 == 0, whole).otherwise(frac)


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text: UTC timestamps, plain decimals, maps as sorted JSON."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = _timestamp_text(c, zone)
        elif isinstance(f.dataType, T.MapType):
            c = json_object(c)
        elif isinstance(f.dataType, T.ArrayType | T.StructType):
            c = F.to_json(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _single_file(df: DataFrame, target: str, header: str | None, options: dict) -> str:
    spark = df.sparkSession
    parent = target.rsplit("/", 1)[0]
    parts_dir = f"{parent}/_parts-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**options).option("header", False).csv(parts_dir)
    parts = fs.list_files(spark, parts_dir, ".csv")
    if header is not None:
        head = f"{parts_dir}/_header.csv"
        fs.write_text(spark, head, header + "\n")
        parts = [head, *parts]
    fs.concat_files(spark, target, parts)
    fs.delete(spark, parts_dir)
    return target


def timestamped_name(prefix: str, suffix: str, now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{prefix}_{now.strftime('%Y%m%dT%H%M%SZ')}_{uuid.uuid4().hex[:6]}{suffix}"


def export_csv(df: DataFrame, folder: str, prefix: str = "events") -> str:
    """Write ``df`` as one CSV file with a header under a timestamped name; returns its path.

    Fields holding commas, quotes or line breaks are quoted (quotes doubled), null is an empty
    field and an empty string is ``""``.
    """
    text = as_text(df)
    target = f"{folder}/{timestamped_name(prefix, '.csv')}"
    header = ",".join(text.columns)
    return _single_file(text, target, header, CSV_OPTIONS)


def read_csv(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back a file written by :func:`export_csv`, every column as text."""
    # The reader maps a quoted empty field ("") to ``emptyValue`` and a bare empty field to null;
    # a control-character marker keeps the two apart and is turned back into "" afterwards.
    options = {k: str(v) for k, v in {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": True}.items()}
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = _csv_records(spark, path).select(F.from_csv("value", schema.toDDL(), options).alias("r")).select("r.*")
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def _csv_records(spark, path: str) -> DataFrame:
    """Text (``value``) of each record after the header, read by many tasks although fields may hold line breaks.

    Quotes within fields are doubled, so a line break lies in a field exactly if an odd number of quotes precedes it.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    lines = lines.withColumn("_odd", odd).filter("_mid > 0")  # without the header
    if lines.filter("_odd = 1").isEmpty():
        return lines.select("value")
    # One row per task.
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = lines.groupBy(F.col("_pid").alias("_of")).agg(F.sum("_odd").alias("_n"))
    totals = totals.select("_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.col("_sum"), F.lit(0))
    counted = lines.withColumn("_sum", F.sum("_odd").over(within)).join(F.broadcast(totals), F.col("_pid") == F.col("_of"))
    counted = counted.withColumn("_before", before)
    whole = (F.col("_before") % 2 == 0) & (F.col("_odd") == 0)
    pieces = counted.filter(~whole).groupBy(F.floor(F.col("_before") / 2)).agg(F.sort_array(F.collect_list(F.struct("_mid", "value"))).alias("_lines"))
    return counted.filter(whole).select("value").union(pieces.select(F.array_join("_lines.value", "\n")))


def export_tsv(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Write ``df`` ordered by ``order_by`` as one headerless tab-separated file at ``path``.

    Meant for small reports (one line per partition), so the ordered rows are gathered into one
    task before writing.
    """
    out = as_text(df).orderBy(*order_by).coalesce(1)
    return _single_file(out, path, None, {"sep": "\t", "quote": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False})


def read_lines(spark, path: str) -> DataFrame:
    """Lines of a text file with their 1-based ``line_no`` (file order).

    The file's splits are numbered from per-split line counts, so a large file is never pulled
    into one task.
    """
    numbered = with_positions(spark.read.text(path), "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), F.col("value"))


def shard_of(df: DataFrame, n: int, columns: Sequence[str]) -> Column:
    """Shard 0..n-1 of each row: the one that scores highest with a hash of the row's canonical values.

    Equal rows share a shard. With one more shard, a row either stays or moves to the new one.
    """
    row = row_hash_signed(df, columns)
    scores = [F.struct(F.xxhash64(row, F.lit(k)).alias("score"), F.lit(k).alias("shard")) for k in range(n)]
    return (F.greatest(*scores) if n > 1 else scores[0])["shard"]


def sharded_write(
    df: DataFrame, locations: Sequence[str], columns: Sequence[str], sort_key: Sequence[str] = ()
) -> list[Table]:
    """Write each row to exactly one of ``locations`` as a day-partitioned table.

    One job writes all shards (partitioned by shard and day); each shard's folder then moves to
    its location. The routing is deterministic, so a retried write lands every row on the same
    shard again.
    """
    spark = df.sparkSession
    n = len(locations)
    for loc in locations:
        if fs.exists(spark, loc):
            raise FileExistsError(f"shard location {loc} already exists")
    staging = f"{locations[0].rstrip('/')}-staging-{uuid.uuid4().hex[:8]}"
    routed = df.withColumn("shard", shard_of(df, n, columns))
    schema = df.schema
    from sparkmirror.sources.tables import _prepare_session

    _prepare_session(spark)
    order = ["shard", "p", *sort_key]
    routed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard", "p").parquet(staging)
    tables = []
    for k, loc in enumerate(locations):
        src = f"{staging}/shard={k}"
        if fs.exists(spark, src):
            fs.rename(spark, src, loc)
        else:
            fs.mkdirs(spark, loc)
        tables.append(Table.create(spark, loc, schema, "p", sort_key, exist_ok=False) if not Table.is_table(spark, loc) else Table.open(spark, loc))
    fs.delete(spark, staging)
    return tables


def add_shard(shards: Sequence[Table], location: str, columns: Sequence[str]) -> Table:
    """Add a shard at ``location`` to those of a sharded table, and move the rows it takes over there.

    Rows reach the new shard before they leave an old one. After a crash the call can be repeated: a shard's rows
    are added once. A repeated call moves nothing.
    """
    first, number = shards[0], len(shards)
    new = Table.create(first.spark, location, first.schema, first.partition_col, first.sort_key, exist_ok=True)
    for k, shard in enumerate(shards):
        rows = shard.read()
        # Stored with the answer, so that each row is hashed once.
        routed = saved(rows.withColumn("_leaves", shard_of(rows, number + 1, columns) == number), "routed")
        leaving, staying = (routed.filter(c).drop("_leaves") for c in (F.col("_leaves"), ~F.col("_leaves")))
        days = [r[0] for r in leaving.select(shard.partition_col).distinct().collect()]
        if days:
            new.append_once(leaving, f"from-{k}")
            shard.replace_partitions(staying, days, cluster=not has_few_files(rows))
    return new
