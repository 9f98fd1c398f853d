"""The whole chain: landing objects -> raw layer -> type-2 history -> reporting table.

One run loads the objects that arrived since the last run, applies their rows to the history
as one change set of plain inserts, and then refreshes the reporting table from the new
history. The report step runs only after the history run is committed, and has its own run
log: a restart after a failure between the two completes the report step only. A run that
finds no new objects writes nothing anywhere. The report uses the bonuses entered by then, and rows
that the reporting table has no room for are set aside whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.rules import compensation
from strata.functions.time import ntz
from strata.operators.scd2 import current_versions
from strata.plans.bonus import bonus_silver_rows
from strata.plans.bronze import insert_feed
from strata.plans.gold import beyond_limits, load_report, report_rows
from strata.plans.ingest import RawLayer
from strata.plans.replay import HistoryMaintainer
from strata.schemas import EMPLOYEE_BONUS_BRONZE, EMPLOYEE_BONUS_SILVER, EMPLOYEE_GOLD, MONEY, names
from strata.sources import fs
from strata.sources.declared import DeclaredTable
from strata.sources.landing import DATA_OBJECT_PATTERN
from strata.sources.store import TableVersions


# Report rows that the reporting table has no room for: their total may have a digit more.
SET_ASIDE = T.StructType([T.StructField(f.name, T.DecimalType(11, 2) if f.name == "total_salary" else f.dataType)
                          for f in EMPLOYEE_GOLD.fields[:-1]])


class Medallion:
    """Pipeline state below one root: raw layer, history store, bonuses, report store, run clocks."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawLayer(spark, f"{self.root}/bronze")
        self.history = HistoryMaintainer(spark, f"{self.root}/silver")
        self.gold = TableVersions(spark, f"{self.root}/gold", EMPLOYEE_GOLD)
        self.aside = TableVersions(spark, f"{self.root}/set_aside", SET_ASIDE)
        self.bonus = TableVersions(spark, f"{self.root}/bonus_silver", EMPLOYEE_BONUS_SILVER)
        self.entries = DeclaredTable(spark, f"{self.root}/bonus_bronze", EMPLOYEE_BONUS_BRONZE, {"load_time": "localtimestamp()"},
                                     "employee_bonus_bronze")

    def start(self, silver: DataFrame, gold: DataFrame, bonus_bronze: DataFrame, raw_table: str | None = None) -> None:
        """Seed the history, the stored bonuses and the report table, and optionally attach an
        existing raw table as the raw layer's first load. Once the report table is seeded,
        starting again changes nothing."""
        if raw_table is not None:
            self.raw.attach("000-existing", raw_table)
        self.history.start_from(silver)
        if not self.gold.log.runs():
            if self.entries.read().isEmpty():
                self.entries.insert(bonus_bronze)
            self.gold.write(0, gold.select(*names(EMPLOYEE_GOLD)))

    def enter_bonuses(self, rows: DataFrame) -> None:
        """Add hand-entered bonuses to the stored ones; a missing ``load_time`` column becomes the current
        time. Every later run reports with them."""
        self.entries.insert(rows, [c for c in EMPLOYEE_BONUS_BRONZE.names if c in rows.columns])

    def set_aside(self) -> DataFrame:
        """The report rows that the last run kept out of the reporting table, for their length or digits."""
        return self.aside.read() if self.aside.log.runs() else self.spark.createDataFrame([], SET_ASIDE)

    def _clock(self, run: int, proposed: dt.datetime) -> dt.datetime:
        """The run time of run N: fixed the first time the run starts, reused on retry."""
        path = f"{self.root}/clock/run={run:09d}.txt"
        fs.create_once(self.spark, path, proposed.isoformat())
        return dt.datetime.fromisoformat(fs.read_text(self.spark, path).strip())

    def _refresh_report(self, run: int, run_ts: dt.datetime, as_of: dt.date) -> None:
        if run in self.gold.log.runs():
            return
        self.bonus.write(run, bonus_silver_rows(self.entries.read()))
        report = report_rows(current_versions(self.history.active(run)), self.bonus.read(run), as_of, compensation)
        self.aside.write(run, report.where(beyond_limits()))
        fitting = report.where(~beyond_limits()).withColumn("total_salary", F.col("total_salary").cast(MONEY))
        self.gold.write(run, load_report(self.gold.read(), fitting, run_ts))

    def complete_pending(self, as_of_for: callable) -> None:
        """Finish report steps of history runs that committed without their report."""
        gold_runs = set(self.gold.log.runs())
        for run in self.history.applied():
            if run > 0 and run not in gold_runs:
                run_ts = self._clock(run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                self._refresh_report(run, run_ts, as_of_for(run_ts))

    def run_landing(self, landing_root: str, run: int, run_ts: dt.datetime, as_of: dt.date | None = None,
                    pattern: str = DATA_OBJECT_PATTERN) -> bool:
        """One run over the objects not loaded yet. Returns False when there was nothing new to do."""
        if run not in self.history.applied():
            # A run may take several loads: one that brought only rejected objects leaves it open.
            loads = [i for i in self.raw.loads() if i.startswith(f"run-{run:09d}")]
            objects = self.raw.new_objects(landing_root, pattern)
            if not objects.isEmpty():
                loads.append(self.raw.append(landing_root, objects, f"run-{run:09d}-{len(loads):04d}")[0])
            rows = self.raw.rows(loads)
            if rows.isEmpty():
                return False
            run_ts = self._clock(run, run_ts)
            changes = insert_feed(rows).withColumn("change_seq", F.lit(run).cast("bigint")) \
                .withColumn("committed_at", ntz(run_ts))
            self.history.apply(run, run_ts, changes)
        run_ts = self._clock(run, run_ts)
        self._refresh_report(run, run_ts, as_of or run_ts.date())
        return True

    def next_run(self) -> int:
        return max(self.history.applied() | set(self.gold.log.runs()) | {0}) + 1

    def run_once(self, landing_root: str, run_ts: dt.datetime, as_of: dt.date | None = None,
                 pattern: str = DATA_OBJECT_PATTERN) -> DataFrame:
        """Load new objects, fold them into the history, refresh the report; returns the
        reporting table after the run (unchanged when nothing new arrived)."""
        self.complete_pending(lambda t: as_of or t.date())
        self.run_landing(landing_root, self.next_run(), run_ts, as_of, pattern)
        return self.gold.read()
