"""The chain run continuously: each time objects have arrived is one pipeline run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.pipeline import Medallion
from strata.sources.landing import DATA_OBJECT_PATTERN
from strata.streaming.ingest import polling


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_medallion_stream(spark: SparkSession, landing_root: str, pipeline: Medallion, checkpoint: str,
                         clock: Callable[[], dt.datetime] = utc_now, pattern: str = DATA_OBJECT_PATTERN,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream: each call loads the objects that have arrived into the raw layer, applies them to
    the history as the pipeline's next run at the clock's time, then refreshes the report.

    Runs are numbered from the pipeline's own stores, so a lost or replaced checkpoint cannot make a
    new run collide with a committed one. A call repeated after a failure completes the same run;
    run times are recorded per run, so it reuses its own."""
    return polling(spark, lambda: pipeline.run_once(landing_root, clock(), pattern=pattern), checkpoint, available_now)
