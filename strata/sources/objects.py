"""Objects below a landing root: listing, reading, writing and moving them inside tasks.

No list of objects passes through Spark's driver, and names that Spark's file readers skip (those that
start with ``_`` or ``.``, and empty files) are objects like any other. The root may be on any file
system that Arrow knows; every executor must reach it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Levels of folders that are listed one by one, each spread over tasks; below them a task lists all.
SPREAD_LEVELS = 2
# Bytes of objects that one task reads, unless a single object has more.
BYTES_PER_TASK = 64 << 20
RAW_RECORD = "file_path string, record_number long, line_number long, record string"


def _store(root: str):
    """A function that gives the file system of ``root`` and the path there. It is made here, so that it
    reaches the workers with the plan and they needn't import this package."""
    local = re.sub("^file:(//)?(?=/)", "", root).rstrip("/")

    def connect():
        from pyarrow import fs
        if local.startswith("/"):
            return fs.LocalFileSystem(), local
        system, path = fs.FileSystem.from_uri(root)
        return system, path.rstrip("/")
    return connect


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object below ``root``: ``file_path`` relative to it, and ``size`` in bytes. A root that
    doesn't exist has none."""
    connect = _store(root)

    def listing(deep: bool):
        def run(batches):
            import pyarrow as pa
            from pyarrow import fs
            system, base = connect()
            for batch in batches:
                found = []
                for folder, path, size in zip(*(column.to_pylist() for column in batch.columns)):
                    if path is not None:
                        found.append((None, path, size))
                        continue
                    inside = system.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=deep, allow_not_found=True))
                    for info in inside:
                        name = info.path[len(base):].lstrip("/")
                        if info.type == fs.FileType.File:
                            found.append((None, name, info.size))
                        elif not deep:
                            found.append((name, None, None))
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                                 ["folder", "file_path", "size"])
        return run

    schema = "folder string, file_path string, size long"
    entries = spark.range(1).select(F.lit("").alias("folder"), F.lit(None).cast("string").alias("file_path"),
                                    F.lit(None).cast("long").alias("size"))
    for _ in range(SPREAD_LEVELS):
        entries = entries.mapInArrow(listing(False), schema).repartition(F.coalesce("folder", "file_path"))
    return entries.mapInArrow(listing(True), schema).select("file_path", "size")


def raw_records(objects: DataFrame, root: str) -> DataFrame:
    """The CSV records of objects (``file_path``) as they are written, without their header line.

    Records end at ``\\n`` or ``\\r\\n`` outside quotes, also mixed within an object; a quote opens a
    field only at its start. Returns ``file_path``, ``record_number`` from 1, ``line_number`` (lines end at
    ``\\n``, quoted ones included), and ``record`` without its ending. Empty lines are no records. An
    object is read line by line, so memory grows with its longest record only.
    """
    connect = _store(root)

    def run(batches):
        import io
        import re

        import pyarrow as pa
        closing = re.compile('[^"]*+(?:""[^"]*+)*+"')

        def left_open(line: str, quoted: bool) -> bool:
            """Whether a quoted field is open after a line, given whether one was before it."""
            at = 0
            while True:
                if not quoted and line.startswith('"', at):
                    quoted, at = True, at + 1
                if quoted:
                    end = closing.match(line, at)
                    if not end:
                        return True
                    quoted, at = False, end.end()
                at = line.find(",", at) + 1
                if not at:
                    return False

        def table(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["file_path", "record_number", "line_number", "record"])

        system, base = connect()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size, number, parts, quoted = [], 0, 0, [], False
                with io.TextIOWrapper(system.open_input_stream(f"{base}/{path}"), "utf-8", "replace", newline="\n") as lines:
                    next(lines, None)
                    for at, line in enumerate(lines, start=2):
                        if not parts:
                            first = at
                        parts.append(line)
                        if '"' in line or quoted:
                            quoted = left_open(line, quoted)
                        if quoted:
                            continue
                        record = "".join(parts)
                        parts = []
                        record = record[:-2] if record.endswith("\r\n") else record.removesuffix("\n")
                        if record:
                            number += 1
                            rows.append((path, number, first, record))
                            size += len(record)
                        if size > 1 << 22 or len(rows) == 10_000:
                            yield table(rows)
                            rows, size = [], 0
                if parts:
                    rows.append((path, number + 1, first, "".join(parts)))
                if rows:
                    yield table(rows)

    return objects.select("file_path").mapInArrow(run, RAW_RECORD)


def spread(objects: DataFrame) -> DataFrame:
    """Deal listed objects (``file_path``, ``size``) to enough tasks for their bytes."""
    total = objects.agg(F.sum("size")).first()[0] or 0
    tasks = max(objects.sparkSession.sparkContext.defaultParallelism, -(-total // BYTES_PER_TASK))
    return objects.repartition(int(tasks), "file_path")


def digests(objects: DataFrame, root: str) -> DataFrame:
    """``file_path`` and ``sha256`` (of the bytes, in lower-case hex) of objects below ``root``."""
    connect = _store(root)

    def run(batches):
        import hashlib

        import pyarrow as pa
        system, base = connect()
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                with system.open_input_file(f"{base}/{path}") as content:
                    found.append(hashlib.file_digest(content, "sha256").hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["file_path", "sha256"])

    return objects.select("file_path").mapInArrow(run, "file_path string, sha256 string")


def write_objects(objects: DataFrame, root: str) -> int:
    """Write each ``content`` as an object at its ``file_path`` below ``root``, replacing one that is there;
    returns how many. An object appears whole."""
    connect = _store(root)

    def run(batches):
        import uuid

        import pyarrow as pa
        system, base = connect()
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folder = f"{base}/{path}".rsplit("/", 1)[0]
                system.create_dir(folder, recursive=True)
                draft = f"{base}.drafts/{uuid.uuid4().hex}"
                system.create_dir(f"{base}.drafts", recursive=True)
                with system.open_output_stream(draft) as out:
                    out.write(content.encode())
                system.move(draft, f"{base}/{path}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["written"])

    return objects.select("file_path", "content").mapInArrow(run, "written long").agg(F.sum("written")).first()[0] or 0


def move_objects(objects: DataFrame, root: str, target: str) -> int:
    """Move objects (``file_path``) from ``root`` to the same path below ``target``, on the same file
    system; returns how many moved now. One that isn't below ``root`` (any more) is passed over, so a
    repeated task does no harm."""
    connect, connect_target = _store(root), _store(target)

    def run(batches):
        import pyarrow as pa
        from pyarrow import fs
        system, base = connect()
        _, kept = connect_target()
        for batch in batches:
            moved = 0
            for path in batch.column(0).to_pylist():
                if system.get_file_info(f"{base}/{path}").type == fs.FileType.File:
                    system.create_dir(f"{kept}/{path}".rsplit("/", 1)[0], recursive=True)
                    system.move(f"{base}/{path}", f"{kept}/{path}")
                    moved += 1
            yield pa.RecordBatch.from_arrays([pa.array([moved], pa.int64())], ["moved"])

    return objects.select("file_path").mapInArrow(run, "moved long").agg(F.sum("moved")).first()[0] or 0
