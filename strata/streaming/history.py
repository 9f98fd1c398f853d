"""Keeping the type-2 history current as change sets stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.replay import HistoryMaintainer
from strata.sources.feed import ChangeFeed


def apply_batch(maintainer: HistoryMaintainer, batch: DataFrame, feed: ChangeFeed | None = None) -> list[int]:
    """Apply every change set present in a micro-batch, in ascending order, each as its own
    run with run time = the set's commit time. Sets already applied (a retried batch) are
    skipped, so a retry neither loses nor repeats a set. Returns the sets applied. With ``feed``, each
    set's rows are read from its own files there instead of from the whole batch."""
    sets = sorted((r.change_seq, r.t) for r in
                  batch.groupBy("change_seq").agg(F.max("committed_at").alias("t")).collect())
    done = []
    for seq, run_ts in sets:
        if maintainer.apply(seq, run_ts, feed.read_set(seq) if feed else batch.where(F.col("change_seq") == seq)):
            done.append(seq)
    return done


def maintain_history(spark: SparkSession, feed: ChangeFeed, maintainer: HistoryMaintainer, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream that folds newly published change sets into the history.

    A micro-batch without rows writes nothing. The consumed position is the stream's
    checkpoint; the history store's run log makes a re-executed batch idempotent.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        apply_batch(maintainer, batch, feed)

    writer = feed.stream().writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
