"""File moves through Hadoop's FileSystem API, so every job works on any URI the cluster mounts.

Only directory-level metadata operations happen here (list, rename, delete, small text files);
data itself is always read and written by Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    p = _path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_file(spark: SparkSession, path: str) -> bool:
    p = _path(spark, path)
    fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively; True if something was removed."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    return bool(fs.exists(p) and fs.delete(p, True))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
    fs = _fs(spark, src)
    d = _path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, src), d):
        raise OSError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if dirs_only and not st.isDirectory():
            continue
        out.append(str(st.getPath().getName()))
    return sorted(out)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly under ``path`` whose name ends with ``suffix``."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        str(st.getPath().toString())
        for st in fs.listStatus(p)
        if st.isFile() and str(st.getPath().getName()).endswith(suffix)
    )


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, in milliseconds since 1970."""
    _fs(spark, path).setTimes(_path(spark, path), millis, -1)


def partition_folder(spark: SparkSession, column: str, value) -> str:
    """Folder name ``column=value`` as Spark's partitioned writer spells it (special characters escaped)."""
    utils = _jvm(spark).org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{column}={utils.escapePathName(str(value))}"


def file_signature(spark: SparkSession, path: str, suffix: str = "") -> str | None:
    """Digest of the names, sizes and modification times of the files directly under ``path``.

    Equal signatures mean the folder holds the same files, unchanged; None when there are none.
    Listing only, no file is opened.
    """
    import hashlib

    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    entries = sorted(
        f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}"
        for st in fs.listStatus(p)
        if st.isFile() and str(st.getPath().getName()).endswith(suffix)
    )
    if not entries:
        return None
    return hashlib.md5("\n".join(entries).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    jvm = _jvm(spark)
    stream = fs.open(_path(spark, path))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def concat_files(spark: SparkSession, target: str, parts: list[str]) -> None:
    """Join ``parts`` into ``target`` in order and remove the parts.

    Uses the file system's metadata-only ``concat`` where it exists (HDFS), which moves no bytes;
    other file systems fall back to a streamed copy.
    """
    jvm = _jvm(spark)
    fs = _fs(spark, target)
    tgt = _path(spark, target)
    if not parts:
        fs.create(tgt, True).close()
        return
    first = _path(spark, parts[0])
    rest = [_path(spark, x) for x in parts[1:]]
    try:
        if rest:
            arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(rest))
            for i, r in enumerate(rest):
                arr[i] = r
            fs.concat(first, arr)
        if not fs.rename(first, tgt):
            raise OSError(f"could not move {parts[0]} to {target}")
        return
    except Exception as exc:
        if "UnsupportedOperationException" not in str(exc) and "not supported" not in str(exc).lower():
            raise
    out = fs.create(tgt, True)
    try:
        for src in parts:
            stream = fs.open(_path(spark, src))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    for src in parts:
        fs.delete(_path(spark, src), False)
