"""A published change feed: one folder per change set, appearing whole.

A set is written to a staging folder beside the feed and then renamed into the feed as
``set-<n>``; readers (batch or streaming) never see half a set, and a set number is
published at most once.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import EMPLOYEE_CHANGES
from strata.sources import fs

# Streams skip files much older than the newest one seen unless told that any age will do.
ANY_AGE = "36500d"
_SET = re.compile(r"/set-(\d+)$")


class ChangeFeed:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = EMPLOYEE_CHANGES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def set_path(self, seq: int) -> str:
        return f"{self.root}/set-{int(seq):09d}"

    def published(self) -> list[int]:
        found = []
        for path in fs.glob(self.spark, f"{self.root}/set-*"):
            m = _SET.search(path.rstrip("/"))
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def publish(self, seq: int, rows: DataFrame) -> bool:
        """Publish one change set; returns False if that set number was already published."""
        target = self.set_path(seq)
        if fs.exists(self.spark, target):
            return False
        staging = f"{self.root}.staging/set-{int(seq):09d}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.parquet(staging)
        if not fs.rename(self.spark, staging, target):
            raise RuntimeError(f"could not publish change set {seq}")
        return True

    def read(self) -> DataFrame:
        """Every published row (a batch read; consumes nothing)."""
        sets = self.published()
        if not sets:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.set_path(s) for s in sets])

    def read_set(self, seq: int) -> DataFrame:
        """The rows of one published set, from its own files."""
        return self.spark.read.schema(self.schema).parquet(self.set_path(seq))

    def stream(self) -> DataFrame:
        """The feed as a stream; each published set's files arrive in one micro-batch."""
        return self.spark.readStream.schema(self.schema).option("maxFileAge", ANY_AGE).parquet(f"{self.root}/set-*")


def publish_by_set(feed: ChangeFeed, changes: DataFrame, seqs: list[int]) -> None:
    """Publish the given set numbers of ``changes`` in ascending order. The rows are laid out by set in one
    pass, then each set's folder is renamed into the feed."""
    staging = f"{feed.root}.staging/sets-{uuid.uuid4().hex[:12]}"
    rows = changes.where(F.col("change_seq").isin(list(seqs))).select(*feed.schema.names, F.col("change_seq").alias("set"))
    rows.repartitionByRange("set", "_row_id").write.partitionBy("set").parquet(staging)
    for seq in sorted(seqs):
        if not fs.exists(feed.spark, feed.set_path(seq)) and not fs.rename(feed.spark, f"{staging}/set={seq}", feed.set_path(seq)):
            raise RuntimeError(f"could not publish change set {seq}")
