"""Continuous ingest of landing CSV objects into the raw layer, and publishing the rows it
appends as a feed of plain inserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.time import ntz
from strata.plans.bronze import insert_feed
from strata.plans.ingest import RawLayer
from strata.sources import fs
from strata.sources.feed import ChangeFeed
from strata.sources.landing import DATA_OBJECT_PATTERN
from strata.sources.objects import digests, list_objects, move_objects, spread


def polling(spark: SparkSession, handle: Callable[[], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call ``handle`` once (``available_now``) or every minute, as a streaming query: a failed call ends the
    query and is made again after a restart. The stream's rows only count the calls; what is new,
    ``handle`` finds out itself, so nothing depends on the checkpoint."""
    calls = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = calls.writeStream.foreachBatch(lambda batch, batch_id: handle()).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_landing(spark: SparkSession, landing_root: str, raw: RawLayer, checkpoint: str,
                   pattern: str = DATA_OBJECT_PATTERN, available_now: bool = True, archive_root: str | None = None) -> StreamingQuery:
    """Append each newly arrived object's rows to the raw layer, all-or-nothing per object.

    Tasks list the landing root, and the raw layer's load log tells which objects are new. So each
    path loads once, even if it is rewritten later, however old the object is when it arrives, and
    whatever became of earlier runs. Malformed objects are recorded in the log as rejected.

    With ``archive_root``, objects from which nothing is left to load move there after each load
    (see :func:`archive_loaded`), so that the listing stays short however many objects have come.
    """
    def handle() -> None:
        raw.load(landing_root, pattern=pattern)
        if archive_root is not None:
            archive_loaded(spark, landing_root, archive_root, raw)

    return polling(spark, handle, checkpoint, available_now)


def archive_loaded(spark: SparkSession, landing_root: str, archive_root: str, raw: RawLayer) -> int:
    """Move the objects that have loaded, or had no records, from the landing root to the same path below
    the archive root; returns how many moved. Rejected objects stay. Only objects in the log of
    committed loads move, so a stop before, between or after moves loses nothing, and the next run
    moves the rest."""
    done = raw.log().where(F.col("status").isin("loaded", "empty")).select("file_path")
    return move_objects(spread(list_objects(spark, landing_root).join(done, "file_path", "left_semi")), landing_root, archive_root)


def landing_inventory(spark: SparkSession, landing_root: str, archive_root: str, raw: RawLayer) -> DataFrame:
    """Where every object stands, ``landing`` or ``archive``, with the digest of its bytes there and the
    number of ``rows`` loaded from it."""
    places = [digests(spread(list_objects(spark, root)), root).withColumn("place", F.lit(place))
              for root, place in ((landing_root, "landing"), (archive_root, "archive"))]
    loaded = raw.log().where("status = 'loaded'").select("file_path", F.col("records").alias("rows"))
    return places[0].unionByName(places[1]).join(loaded, "file_path", "left") \
        .select("file_path", "place", "sha256", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def publish_new_loads(spark: SparkSession, raw: RawLayer, feed: ChangeFeed) -> list[int]:
    """Publish every committed raw load not published yet as one change set of plain inserts,
    in load order; returns the set numbers published.

    Only committed loads are read, so rows of an interrupted load attempt never reach the
    feed. A marker per load, created before the set is published, fixes which set carries it:
    running the publisher again (or after a failure) publishes each appended row exactly once.
    """
    published = []
    taken = [int(fs.read_text(spark, m)) for m in fs.glob(spark, f"{feed.root}.loads/load=*")]
    for load_id in raw.loads():
        marker = f"{feed.root}.loads/load={load_id}"
        if not fs.exists(spark, marker):
            taken.append(max([0, *taken, *feed.published()]) + 1)
            fs.create_once(spark, marker, str(taken[-1]))
        seq = int(fs.read_text(spark, marker))
        if fs.exists(spark, feed.set_path(seq)):
            continue
        row_id = F.md5(F.concat_ws("/", F.lit(load_id), F.monotonically_increasing_id().cast("string")))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = insert_feed(raw.rows([load_id])).withColumn("_row_id", row_id) \
            .withColumn("change_seq", F.lit(seq).cast("bigint")) \
            .withColumn("committed_at", ntz(now))
        if feed.publish(seq, rows):
            published.append(seq)
    return published
