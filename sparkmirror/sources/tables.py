"""Day-partitioned Parquet tables with a stored definition.

Layout of a table at ``location``::

    location/_table.json          definition: schema (with column defaults), partition column, sort key
    location/p=20240101/*.parquet one folder per day partition (``location/data/`` when unpartitioned)
    location/_staging/<id>/       partitions being rewritten, published by folder moves

Rewrites never touch the live folders until the new contents are fully written: a job writes the
new partitions to staging, marks the staging complete, then swaps folders partition by partition.
A rerun after a crash finds a complete staging and publishes it without recomputing (so an update
such as ``x = x + 1`` is never applied twice); an incomplete staging is discarded. Partitions that
a rewrite leaves empty are removed, because a dynamic overwrite would silently keep them.

Column defaults are stored as Spark column-default metadata, so files written before a column was
added read its declared default without being rewritten.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmirror.sources import fs

DEFINITION_FILE = "_table.json"
STAGING_DIR = "_staging"
READY_MARKER = "_READY"
APPENDED_DIR = "_appended"
MAX_RECORDS_PER_FILE = 5_000_000
# Rows read from more files than this per partition are clustered anew when they are copied.
FEW_FILES = 8
DEFAULT_METADATA_KEYS = ("CURRENT_DEFAULT", "EXISTS_DEFAULT")


def _prepare_session(spark: SparkSession) -> None:
    # Parquet's legacy INT96 timestamps carry no usable statistics; write standard micros.
    if spark.conf.get("spark.sql.parquet.outputTimestampType", "INT96") == "INT96":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def sql_literal(value, dtype: T.DataType) -> str:
    """SQL text of a default value of type ``dtype``."""
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise ValueError("timestamp defaults need a time zone")
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({value} AS {dtype.simpleString().upper()})"


def with_default(f: T.StructField, value) -> T.StructField:
    """Copy of ``f`` that declares ``value`` as its default."""
    meta = dict(f.metadata or {})
    lit = sql_literal(value, f.dataType)
    meta["CURRENT_DEFAULT"] = lit
    meta["EXISTS_DEFAULT"] = lit
    return T.StructField(f.name, f.dataType, f.nullable, meta)


def with_computed_default(f: T.StructField, expression: str) -> T.StructField:
    """Copy of ``f`` whose default is an SQL expression, evaluated once per insert (``current_timestamp()``)."""
    return T.StructField(f.name, f.dataType, f.nullable, {**(f.metadata or {}), "CURRENT_DEFAULT": expression})


def default_column(f: T.StructField) -> Column:
    """Column holding the declared default of ``f`` (null when it declares none)."""
    lit = (f.metadata or {}).get("CURRENT_DEFAULT")
    if lit is None:
        return F.lit(None).cast(f.dataType)
    return F.expr(lit).cast(f.dataType)


def has_few_files(rows: DataFrame) -> bool:
    """Whether ``rows`` are read from few files per folder, so a sorted table's copy needs no new clustering."""
    files = rows.inputFiles()
    return len(files) <= FEW_FILES * len({f.rsplit("/", 1)[0] for f in files})


@dataclass
class Table:
    """Handle on a stored table; create with :meth:`create` or open with :meth:`open`."""

    spark: SparkSession
    location: str
    schema: T.StructType
    partition_col: str | None = "p"
    sort_key: tuple[str, ...] = ()
    properties: dict = field(default_factory=dict)

    # ------------------------------------------------------------------ definition
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: T.StructType,
        partition_col: str | None = "p",
        sort_key: Sequence[str] = (),
        properties: dict | None = None,
        exist_ok: bool = False,
    ) -> Table:
        """Create an empty table; ``schema`` includes the partition column when there is one."""
        if fs.exists(spark, f"{location}/{DEFINITION_FILE}"):
            if not exist_ok:
                raise FileExistsError(f"table already exists at {location}")
            return cls.open(spark, location)
        if partition_col is not None and partition_col not in schema.fieldNames():
            raise ValueError(f"partition column {partition_col} not in schema")
        t = cls(spark, location, schema, partition_col, tuple(sort_key), dict(properties or {}))
        fs.mkdirs(spark, location)
        t._save_definition()
        return t

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Table:
        d = json.loads(fs.read_text(spark, f"{location}/{DEFINITION_FILE}"))
        schema = T.StructType.fromJson(d["schema"])
        return cls(spark, location, schema, d.get("partition_col"), tuple(d.get("sort_key", ())), d.get("properties", {}))

    @staticmethod
    def is_table(spark: SparkSession, location: str) -> bool:
        return fs.exists(spark, f"{location}/{DEFINITION_FILE}")

    def definition(self) -> dict:
        return {
            "schema": json.loads(self.schema.json()),
            "partition_col": self.partition_col,
            "sort_key": list(self.sort_key),
            "properties": self.properties,
        }

    def _save_definition(self) -> None:
        fs.write_text(self.spark, f"{self.location}/{DEFINITION_FILE}", json.dumps(self.definition(), indent=1))

    @property
    def data_columns(self) -> list[str]:
        return [n for n in self.schema.fieldNames() if n != self.partition_col]

    def add_column(self, name: str, dtype: T.DataType | str, default=None) -> None:
        """Add a column with a default; stored files are not rewritten and read the default."""
        if name in self.schema.fieldNames():
            raise ValueError(f"column {name} already exists")
        if isinstance(dtype, str):
            dtype = T._parse_datatype_string(dtype)
        new = with_default(T.StructField(name, dtype, True), default)
        fields = list(self.schema.fields)
        if self.partition_col is not None:
            idx = self.schema.fieldNames().index(self.partition_col)
            fields.insert(idx, new)
        else:
            fields.append(new)
        self.schema = T.StructType(fields)
        self._save_definition()

    # ------------------------------------------------------------------ reading
    def _data_root(self) -> str:
        return self.location if self.partition_col else f"{self.location}/data"

    def partitions(self) -> list[int]:
        """Day partitions that currently hold files (listing only, no data read)."""
        if self.partition_col is None:
            return []
        prefix = f"{self.partition_col}="
        out = []
        for name in fs.list_names(self.spark, self.location, dirs_only=True):
            if name.startswith(prefix):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def file_signatures(self) -> dict[int, str]:
        """Per partition holding data files, a signature of its files (see ``fs.file_signature``)."""
        out = {}
        for p in self.partitions():
            sig = fs.file_signature(self.spark, self.partition_path(p), ".parquet")
            if sig is not None:
                out[p] = sig
        return out

    def partition_path(self, p: int) -> str:
        return f"{self.location}/{self.partition_col}={int(p)}"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """The table's rows; ``partitions`` restricts the scan to those day folders."""
        reader = self.spark.read.schema(self.schema)
        if self.partition_col is None:
            if not fs.list_files(self.spark, self._data_root(), ".parquet"):
                return self.spark.createDataFrame([], self.schema)
            return reader.parquet(self._data_root())
        present = self.partitions()
        if partitions is not None:
            wanted = {int(x) for x in partitions}
            present = [p for p in present if p in wanted]
        if not present:
            return self.spark.createDataFrame([], self.schema)
        if partitions is None:
            return reader.parquet(self.location)
        paths = [self.partition_path(p) for p in present]
        return reader.option("basePath", self.location).parquet(*paths)

    # ------------------------------------------------------------------ writing
    def _conform(self, df: DataFrame) -> DataFrame:
        """Columns in table order and types; absent columns take their declared default."""
        have = set(df.columns)
        cols = []
        for f in self.schema.fields:
            c = F.col(f.name).cast(f.dataType) if f.name in have else default_column(f)
            cols.append(c.alias(f.name))
        return df.select(*cols)

    def _write(self, df: DataFrame, path: str, mode: str, cluster: bool) -> None:
        _prepare_session(self.spark)
        out = self._conform(df)
        order = [c for c in ((self.partition_col,) if self.partition_col else ()) + self.sort_key]
        if cluster and order:
            # Range partitioning on (p, sort key) splits a hot day over many tasks and yields
            # files that are sorted and disjoint within each partition.
            out = out.repartitionByRange(*order)
        if order:
            out = out.sortWithinPartitions(*order)
        w = out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if self.partition_col:
            w = w.partitionBy(self.partition_col).option("partitionOverwriteMode", "static")
        w.parquet(path)

    def append(self, df: DataFrame, cluster: bool = False) -> None:
        """Add rows; every partition they touch keeps its existing files."""
        self._write(df, self._data_root(), "append", cluster)

    def append_once(self, df: DataFrame, token: str) -> bool:
        """Append ``df`` exactly once per ``token``, even when the call is repeated after a crash.

        The rows are written to a staging folder, then each file moves into its partition folder
        under a name that starts with ``token``; a marker in ``_appended/`` records completion.
        A repeated call with a completed token adds nothing and returns False.
        """
        done = f"{self.location}/{APPENDED_DIR}/{token}"
        if fs.exists(self.spark, done):
            return False
        staging = self._new_staging(f"append-{token}")
        ready = f"{staging}/{READY_MARKER}"
        if not fs.exists(self.spark, ready):
            fs.delete(self.spark, staging)
            if self.partition_col:
                # Few files per partition, as each is moved on its own.
                df = df.hint("rebalance", self.partition_col)
            self._write(df, staging if self.partition_col else f"{staging}/data", "overwrite", False)
            fs.write_text(self.spark, ready, token)
        if self.partition_col:
            folders = [n for n in fs.list_names(self.spark, staging, True) if n.startswith(f"{self.partition_col}=")]
        else:
            folders = ["data"]
        for folder in folders:
            for src in fs.list_files(self.spark, f"{staging}/{folder}", ".parquet"):
                name = src.rsplit("/", 1)[1]
                target = f"{self.location}/{folder}/{token}-{name}"
                if not fs.exists(self.spark, target):
                    fs.rename(self.spark, src, target)
        fs.write_text(self.spark, done, token)
        fs.delete(self.spark, staging)
        return True

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole contents with ``df`` (staged, then swapped)."""
        if self.partition_col is None:
            staging = self._new_staging()
            self._write(df, f"{staging}/data", "overwrite", True)
            fs.write_text(self.spark, f"{staging}/{READY_MARKER}", json.dumps({"data": True}))
            self._publish(staging)
            return
        self.replace_partitions(df, None)

    def _new_staging(self, op_id: str | None = None) -> str:
        return f"{self.location}/{STAGING_DIR}/{op_id or uuid.uuid4().hex}"

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[int] | None, op_id: str | None = None, cluster: bool = True
    ) -> list[int]:
        """Make each partition in ``partitions`` hold exactly the rows of ``df`` for it.

        ``partitions=None`` means every partition present in the table or in ``df``. Rows of ``df``
        outside ``partitions`` are ignored. Partitions left without rows are removed. With an
        ``op_id``, a rerun after a crash publishes the completed staging instead of recomputing.
        Rows that come from a clustered table can go without another shuffle (``cluster=False``): each task
        writes those of its files. Returns the partitions that were replaced.
        """
        return self.publish(self.stage(df, partitions, op_id, cluster))

    def keep_rows(self, kept: Column, partitions: Sequence[int], op_id: str | None = None) -> list[int]:
        """Rewrite ``partitions`` with only those rows where ``kept`` is true."""
        rows = self.read(partitions).filter(kept)
        return self.replace_partitions(rows, partitions, op_id, cluster=not has_few_files(rows))

    def stage(
        self, df: DataFrame, partitions: Iterable[int] | None, op_id: str | None = None, cluster: bool = True
    ) -> str:
        """Write the new contents of ``partitions`` to a staging folder and mark it complete.

        Nothing live changes; :meth:`read_staged` shows the staged rows and :meth:`publish` makes
        them live. A completed staging with the same ``op_id`` is reused, unless a live partition it
        would replace has changed since.
        """
        if self.partition_col is None:
            raise ValueError("table is not partitioned")
        staging = self._new_staging(op_id)
        ready = f"{staging}/{READY_MARKER}"
        if op_id is not None and fs.exists(self.spark, ready) and not self._changed_since(staging):
            return staging
        fs.delete(self.spark, staging)
        # Taken before the rows are read, so a write that comes in between counts as a later change.
        seen = self.file_signatures()
        if partitions is not None:
            wanted = sorted({int(x) for x in partitions})
            df = df.filter(F.col(self.partition_col).isin(wanted)) if wanted else df.limit(0)
        self._write(df, staging, "overwrite", cluster)
        staged = [int(n.split("=", 1)[1]) for n in fs.list_names(self.spark, staging, True) if "=" in n]
        if partitions is None:
            wanted = sorted(set(staged) | set(self.partitions()))
        # The marker names the partitions to replace and those that have staged rows, so a
        # publish interrupted after some folder moves can be finished without losing them.
        live = {str(p): seen[p] for p in wanted if p in seen}
        fs.write_text(self.spark, ready, json.dumps({"partitions": wanted, "staged": sorted(staged), "live": live}))
        return staging

    def _changed_since(self, staging: str) -> set[int]:
        """Partitions still to be replaced by a completed staging whose live files are not those it saw."""
        marker = json.loads(fs.read_text(self.spark, f"{staging}/{READY_MARKER}"))
        changed = set()
        for p in map(int, marker.get("partitions", ()) if "live" in marker else ()):
            moved_in = p in marker["staged"] and not fs.exists(self.spark, f"{staging}/{self.partition_col}={p}")
            now = None if moved_in else fs.file_signature(self.spark, self.partition_path(p), ".parquet")
            if now is not None and now != marker["live"].get(str(p)):
                changed.add(p)
        return changed

    def read_staged(self, staging: str) -> DataFrame:
        """Rows of a completed staging (only partitions that hold rows)."""
        if not any("=" in n for n in fs.list_names(self.spark, staging, True)):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(staging)

    def staged_partitions(self, staging: str) -> list[int]:
        return [int(p) for p in json.loads(fs.read_text(self.spark, f"{staging}/{READY_MARKER}"))["partitions"]]

    def discard(self, staging: str) -> None:
        """Remove a staging folder this table created."""
        if not staging.startswith(f"{self.location}/{STAGING_DIR}/"):
            raise ValueError("not a staging folder of this table")
        fs.delete(self.spark, staging)

    def publish(self, staging: str) -> list[int]:
        """Swap the staged partitions in, one folder move each, and remove the staging."""
        return self._publish(staging)

    def _publish(self, staging: str, leave: Iterable[int] = ()) -> list[int]:
        """Swap a completed staging in, but for partitions to ``leave``; safe to repeat after a crash part-way through."""
        marker = json.loads(fs.read_text(self.spark, f"{staging}/{READY_MARKER}"))
        if marker.get("data"):
            # Unpartitioned: one folder swap. Once the staged folder has moved, nothing is left to do.
            if fs.exists(self.spark, f"{staging}/data"):
                fs.delete(self.spark, self._data_root())
                fs.rename(self.spark, f"{staging}/data", self._data_root())
            fs.delete(self.spark, staging)
            return []
        wanted = [int(p) for p in marker["partitions"] if int(p) not in set(leave)]
        has_rows = {int(p) for p in marker["staged"]}
        for p in wanted:
            live = self.partition_path(p)
            staged = f"{staging}/{self.partition_col}={int(p)}"
            if p not in has_rows:
                fs.delete(self.spark, live)
            elif fs.exists(self.spark, staged):
                fs.delete(self.spark, live)
                fs.rename(self.spark, staged, live)
            # else: moved in by an earlier, interrupted publish
        fs.delete(self.spark, staging)
        return wanted

    def recover(self) -> list[str]:
        """Finish rewrites a crash interrupted: publish complete stagings, discard the rest.

        A partition that was written to after its rewrite was staged stays as it is.
        """
        done = []
        root = f"{self.location}/{STAGING_DIR}"
        for name in fs.list_names(self.spark, root, dirs_only=True):
            staging = f"{root}/{name}"
            if name.startswith("append-"):
                # An exactly-once append finishes when it is called again with its token.
                continue
            if fs.exists(self.spark, f"{staging}/{READY_MARKER}"):
                self._publish(staging, self._changed_since(staging))
                done.append(name)
            else:
                fs.delete(self.spark, staging)
        return done

    def drop_partitions(self, partitions: Iterable[int]) -> list[int]:
        """Remove the folders of ``partitions``; absent ones are a no-op. Returns those removed."""
        removed = []
        for p in sorted({int(x) for x in partitions}):
            if fs.delete(self.spark, self.partition_path(p)):
                removed.append(p)
        return removed


def write_table(
    df: DataFrame,
    location: str,
    partition_col: str | None = "p",
    sort_key: Sequence[str] = (),
    schema: T.StructType | None = None,
    properties: dict | None = None,
    cluster: bool = True,
) -> Table:
    """Create a table at ``location`` holding ``df``, clustered by partition and sort key unless it already is."""
    t = Table.create(df.sparkSession, location, schema or df.schema, partition_col, sort_key, properties)
    if partition_col:
        t._write(df, location, "append", cluster)
    else:
        t._write(df, t._data_root(), "append", True)
    return t
