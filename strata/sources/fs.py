"""File-system queries through Hadoop's FileSystem API, so that paths on HDFS, object stores
and local disks behave the same as for Spark's own readers and writers."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


# Scheme and authority at the start of a path URI, such as "file:" or "hdfs://namenode:8020".
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def bare_path(path: str) -> str:
    """A path without scheme and authority, with one trailing slash."""
    return re.sub(SCHEME, "", path).rstrip("/") + "/"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def glob(spark: SparkSession, pattern: str, filled: bool = False) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted; empty when nothing matches. ``filled``: leave
    out files without content."""
    fs, hpath = _fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses if not filled or s.getLen() > 0)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file unless it exists; returns whether this call created it.

    The text is written beside the file and then renamed, so a stop in between leaves no file or
    a whole one. An empty file, left by a stop of another kind, counts as absent. A file with
    content is never overwritten: the first marker wins and stays."""
    fs, hpath = _fs(spark, path)
    if has_content(spark, path):
        return False
    stale = fs.exists(hpath)
    _, draft = _fs(spark, path if stale else f"{hpath.getParent()}/.{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, stale)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if stale or (not fs.exists(hpath) and fs.rename(draft, hpath)):
        return True
    fs.delete(draft, False)
    return False


def has_content(spark: SparkSession, path: str) -> bool:
    """Whether a file exists and isn't empty."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).getLen() > 0


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder (atomic on HDFS and local disks); creates the parent of dst."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    fs.mkdirs(hdst.getParent())
    return bool(fs.rename(hsrc, hdst))


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """(path, length) of every file below ``root``, zero-byte ones included, as the file
    system lists them (Spark's readers skip empty files)."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        found.append((str(status.getPath().toString()), int(status.getLen())))
    return found
