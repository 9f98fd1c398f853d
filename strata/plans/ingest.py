"""Loading landing objects into the raw layer (employee_bronze) and auditing the landing zone.

The raw table is a folder of load batches, ``load=<id>/attempt=<a>``, plus a load log
``_loads/load=<id>/attempt=<a>`` listing every object path the load handled and what happened
to it. A load counts once its marker ``_loads/load=<id>/_COMMITTED`` (created after both
writes, never overwritten) names its attempt, so an interrupted load leaves nothing visible
and can be rerun. Objects already in the log are never loaded again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dominance import dominance_count
from strata.schemas import EMPLOYEE_BRONZE
from strata.session import work_dir
from strata.sources import fs
from strata.sources.landing import (BRONZE_COLUMNS, DATA_OBJECT_PATTERN, PATH, object_verdicts,
                                    read_records, selected_objects)
from strata.sources.tables import read_table, write_parquet

LOG_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("records", T.LongType()),
                           T.StructField("bad_records", T.LongType()), T.StructField("status", T.StringType())])


class RawLayer:
    """The raw employee table as a folder of committed load batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> list[str]:
        """Ids of committed loads."""
        ids = []
        for marker in fs.glob(self.spark, f"{self.root}/_loads/load=*/_COMMITTED", filled=True):
            folder = marker.rsplit("/_COMMITTED", 1)[0]
            ids.append(folder.rsplit("load=", 1)[1])
        return sorted(ids)

    def _attempt(self, load_id: str) -> str:
        return fs.read_text(self.spark, f"{self.root}/_loads/load={load_id}/_COMMITTED").strip()

    def _data_path(self, load_id: str) -> str:
        target = self._attempt(load_id)
        return target if not target.startswith("attempt=") else f"{self.root}/load={load_id}/{target}"

    def attach(self, load_id: str, path: str) -> None:
        """Make an existing raw table (Parquet with the raw columns) the content of load
        ``load_id`` without copying it; later loads append after it."""
        fs.create_once(self.spark, f"{self.root}/_loads/load={load_id}/_COMMITTED", path)

    def log(self) -> DataFrame:
        """Every object path handled so far, with its record counts and status."""
        ids = self.loads()
        if not ids:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        logged = [i for i in ids if self._attempt(i).startswith("attempt=")]
        if not logged:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            *[f"{self.root}/_loads/load={i}/{self._attempt(i)}" for i in logged])

    def rows(self, load_ids: list[str] | None = None) -> DataFrame:
        ids = self.loads() if load_ids is None else load_ids
        paths = [self._data_path(i) for i in ids]
        if not paths:
            return self.spark.createDataFrame([], EMPLOYEE_BRONZE)
        return self.spark.read.schema(EMPLOYEE_BRONZE).parquet(*paths)

    def new_objects(self, landing_root: str, pattern: str = DATA_OBJECT_PATTERN) -> DataFrame:
        """The selected objects below a landing root that no load has handled yet, as listed now."""
        fresh = selected_objects(self.spark, landing_root, pattern).join(self.log().select("file_path"), "file_path", "left_anti")
        return write_parquet(fresh, f"{work_dir(self.spark, 'new-objects')}/objects")

    def append(self, landing_root: str, objects: DataFrame, load_id: str | None = None) -> tuple[str, DataFrame]:
        """Append the records of not-yet-loaded objects (``file_path``, ``size``), all-or-nothing per object.

        Returns the load id and the rows it added. Each attempt writes new folders (rows and
        log entry); a marker created only once commits the attempt. A retry of a committed load
        id adds nothing; a retry of an uncommitted one writes a fresh attempt.
        """
        load_id = load_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if load_id in self.loads():
            return load_id, self.rows([load_id])
        attempt = f"attempt={uuid.uuid4().hex}"
        # The parsed records feed both the per-object verdicts and the rows; keep them for the
        # duration of the load so the CSV text is parsed once (a lost block is re-parsed).
        records = read_records(objects, landing_root).drop("record").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            verdicts = objects.select(F.col("file_path").alias(PATH)).join(object_verdicts(records), PATH, "left").na.fill(0)
            good = verdicts.where((F.col("bad_records") == 0) & (F.col("records") > 0)).select(PATH)
            rows = records.join(good, PATH, "left_semi").select(*BRONZE_COLUMNS)
            rows.write.parquet(f"{self.root}/load={load_id}/{attempt}")
            status = (F.when(F.col("bad_records") > 0, F.lit("rejected")).when(F.col("records") == 0, F.lit("empty"))
                      .otherwise(F.lit("loaded")))
            verdicts.select(F.col(PATH).alias("file_path"), "records", "bad_records", status.alias("status")) \
                .write.parquet(f"{self.root}/_loads/load={load_id}/{attempt}")
            fs.create_once(self.spark, f"{self.root}/_loads/load={load_id}/_COMMITTED", attempt)
        finally:
            records.unpersist()
        return load_id, self.rows([load_id])

    def load(self, landing_root: str, load_id: str | None = None, pattern: str = DATA_OBJECT_PATTERN) -> DataFrame:
        """Load every selected object not handled before; returns the rows added. Without new objects
        nothing is written."""
        objects = self.new_objects(landing_root, pattern)
        if objects.isEmpty():
            return self.rows([])
        return self.append(landing_root, objects, load_id)[1]

    def not_loaded(self) -> DataFrame:
        """Objects that loaded nothing, with the reason: a record that did not fit, or no
        records at all (header only or zero bytes)."""
        reason = F.when(F.col("status") == "empty", F.lit("no records")).otherwise(
            F.format_string("%d of %d records malformed or unconvertible", F.col("bad_records"), F.col("records")))
        return self.log().where(F.col("status") != "loaded").select("file_path", "status", reason.alias("reason"))


def load_landing(spark: SparkSession, landing_root: str, raw_root: str, pattern: str = DATA_OBJECT_PATTERN,
                 load_id: str | None = None) -> DataFrame:
    """Load every selected landing object not loaded before into the raw layer; returns the
    rows this load appended (none when no new object arrived)."""
    return RawLayer(spark, raw_root).load(landing_root, load_id, pattern)


def late_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing objects that arrived after objects written later than them, with how many
    such objects arrived before them (equal timestamps never count)."""
    listing = read_table(spark, root, "landing_files").select("file_path", "last_modified", "arrived_at")
    counted = dominance_count(listing, "file_path", greater="last_modified", smaller="arrived_at")
    return listing.join(counted.where(F.col("count") > 0), "file_path") \
        .select("file_path", "last_modified", "arrived_at", F.col("count").alias("newer_arrived_before"))


# Reference SQL (DuckDB dialect) for the landing audit.
LATE_LANDING_SQL = """
SELECT a.file_path, a.last_modified, a.arrived_at, count(*) AS newer_arrived_before
FROM landing_files a JOIN landing_files b ON b.last_modified > a.last_modified AND b.arrived_at < a.arrived_at
GROUP BY ALL
"""

