"""Independent incremental consumers of a change feed.

Each consumer has its own checkpoint (its position) and its own output folder. A micro-batch
is written to a new attempt folder below ``received/run=<id>`` and committed by a marker
created only once, before the checkpoint commits the batch. Each marker lists all batches so far. A batch re-executed after a
failure has the same id and the same files; if its first attempt was committed, the retry
adds nothing. Every consumer receives every row exactly once, whatever the others do.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.feed import ChangeFeed
from strata.sources.store import RunLog, new_attempt


class FeedConsumer:
    def __init__(self, spark: SparkSession, name: str, feed: ChangeFeed, root: str):
        self.spark = spark
        self.name = name
        self.feed = feed
        self.root = f"{root.rstrip('/')}/{name}"
        self.log = RunLog(spark, f"{self.root}/received")

    def run_available(self) -> None:
        """Consume everything published since this consumer's last position, then stop."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            if self.log.committed(batch_id):
                return
            attempt = new_attempt(self.log.root, batch_id)
            batch.select(F.lit(self.name).alias("consumer"), *self.feed.schema.names).write.parquet(attempt)
            self.log.commit(batch_id, attempt, json.dumps([*self._parts(), attempt[len(self.log.root) + 1:]]))

        query = (self.feed.stream().writeStream.foreachBatch(handle)
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def _parts(self) -> list[str]:
        """The folders of all batches so far, as the last marker lists them."""
        last = self.log.last()
        return [] if last is None else json.loads(self.log.note(last))

    def received(self) -> DataFrame:
        """Every row this consumer has received so far."""
        schema = T.StructType([T.StructField("consumer", T.StringType()), *self.feed.schema.fields])
        parts = self._parts()
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.log.root}/{part}" for part in parts])

    def peek(self) -> DataFrame:
        """Published rows this consumer has not received yet; moves no position. Sets arrive
        whole, so a set is either fully received or not at all."""
        seen = self.received().select("change_seq").distinct()
        return self.feed.read().join(seen, "change_seq", "left_anti")
