"""Write-once, per-run versioned stores for tables that a job rewrites while reading them.

Overwriting a Parquet folder that the same plan reads deletes the input first, so run N of a
store writes a new folder ``run=N/attempt=<id>``. When the write has finished, a marker
``run=N/_COMMITTED`` naming the attempt is created, only if absent. Readers follow the
marker; an interrupted attempt is simply never referenced, and a retry writes a fresh
attempt. Nothing is ever overwritten or deleted, so a retried or concurrent run cannot
damage committed data, and a restart resumes after the last committed run.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import fs

_RUN = re.compile(r"/run=(\d+)/_COMMITTED$")
MARKER = "_COMMITTED"


def run_path(root: str, run: int) -> str:
    return f"{root.rstrip('/')}/run={int(run):09d}"


def new_attempt(root: str, run: int) -> str:
    return f"{run_path(root, run)}/attempt={uuid.uuid4().hex}"


class RunLog:
    """Which runs below a root are committed, read from their markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> list[int]:
        found = []
        for path in fs.glob(self.spark, f"{self.root}/run=*/{MARKER}", filled=True):
            m = _RUN.search(path)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def last(self) -> int | None:
        runs = self.runs()
        return runs[-1] if runs else None

    def committed(self, run: int) -> bool:
        return fs.has_content(self.spark, f"{run_path(self.root, run)}/{MARKER}")

    def commit(self, run: int, attempt_path: str, note: str = "") -> None:
        """Commit an attempt of run N, with a note about it, unless another attempt already is."""
        name = attempt_path.rsplit("/", 1)[1]
        fs.create_once(self.spark, f"{run_path(self.root, run)}/{MARKER}", f"{name}\n{note}")

    def _marker(self, run: int) -> list[str]:
        return fs.read_text(self.spark, f"{run_path(self.root, run)}/{MARKER}").split("\n", 1)

    def attempt(self, run: int) -> str:
        """The committed attempt's path."""
        return f"{run_path(self.root, run)}/{self._marker(run)[0].strip()}"

    def note(self, run: int) -> str:
        return self._marker(run)[1]


class TableVersions:
    """A table rewritten whole by every run: run N holds the table after run N."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log = RunLog(spark, self.root)

    def path(self, run: int) -> str:
        return self.log.attempt(run)

    def write(self, run: int, df: DataFrame) -> None:
        """Store run N unless it is already committed."""
        if self.log.committed(run):
            return
        attempt = new_attempt(self.root, run)
        df.write.parquet(attempt)
        self.log.commit(run, attempt)

    def read(self, run: int | None = None) -> DataFrame:
        run = self.log.last() if run is None else run
        if run is None:
            raise ValueError(f"no committed run in {self.root}")
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self.path(run))


class HistoryVersions:
    """A type-2 history stored so that a run rewrites only the active versions it can change.

    Active versions are kept in buckets by a hash of their id. Run N writes its attempt with two parts:
    ``part=closed`` (versions closed by run N) and ``part=active`` (all versions active after run N in the
    buckets it touched). Its marker notes where every bucket and every closed part was written last, so
    reading takes one marker, however many runs there were. Closed versions never change again, and the
    cost of a run grows with the buckets that its ids fall into, not with the length of history.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "employee_id",
                 rows_per_bucket: int = 100_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self.log = RunLog(spark, self.root)

    def _layout(self, run: int | None) -> dict:
        """``buckets``: their number, fixed by the first run; ``active``: bucket to attempt; ``closed``: attempts."""
        run = self.log.last() if run is None else run
        if run is None:
            raise ValueError(f"no committed run in {self.root}")
        return json.loads(self.log.note(run))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(buckets))

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the ids of ``rows``."""
        buckets = self._layout(None)["buckets"]
        return [0] if buckets == 1 else [r[0] for r in rows.select(self._bucket(buckets)).distinct().collect()]

    def write(self, run: int, versions: DataFrame, touched: list[int] | None = None) -> None:
        """Store run N. ``versions`` holds every version active after the run in the ``touched`` buckets
        (by default all) plus the versions the run closed (for the first run: the whole starting history)."""
        if self.log.committed(run):
            return
        if self.log.last() is None:
            layout = {"buckets": 1 + versions.where("is_active").count() // self.rows_per_bucket, "active": {}, "closed": []}
        else:
            layout = self._layout(None)
        parted = versions.withColumn("part", F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("closed"))) \
            .withColumn("bucket", self._bucket(layout["buckets"]))
        if layout["buckets"] > 1:
            parted = parted.repartition(layout["buckets"], self.key)  # by the same hash: one task for each bucket
        attempt = new_attempt(self.root, run)
        parted.write.partitionBy("part", "bucket").parquet(attempt)
        home = attempt[len(self.root) + 1:]
        written = [path.rsplit("/", 2)[1:] for path in fs.glob(self.spark, f"{attempt}/part=*/bucket=*")]
        kept = {b: where for b, where in layout["active"].items() if touched is not None and int(b) not in touched}
        layout["active"] = kept | {bucket.removeprefix("bucket="): home for part, bucket in written if part == "part=active"}
        layout["closed"] += [home] if any(part == "part=closed" for part, _ in written) else []
        self.log.commit(run, attempt, json.dumps(layout))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{path}" for path in paths]).select(*self.schema.names)

    def active(self, run: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Versions active after run N, the only rows the next run can change; of some buckets or all."""
        homes = self._layout(run)["active"]
        return self._read([f"{home}/part=active/bucket={b}" for b, home in homes.items() if buckets is None or int(b) in buckets])

    def read(self, run: int | None = None) -> DataFrame:
        """The whole history after run N."""
        layout = self._layout(run)
        return self._read([f"{home}/part=closed/bucket=*" for home in layout["closed"]]
                          + [f"{home}/part=active/bucket={b}" for b, home in layout["active"].items()])
