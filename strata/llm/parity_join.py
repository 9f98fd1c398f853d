"""Exact Jaccard join of documents on their word shingles, by parity sketches.

Each shingle flips one bit of a wide sketch, so two sketches differ in at most as many bits as
their sets have unshared shingles, and similar sets have few of those. The sketch is cut into
more blocks than a similar pair can differ in: by the pigeonhole principle the pair then agrees
in a whole non-empty block. Documents are therefore joined on (size band, block, content of the
block), and candidate pairs are verified on the full sets. A block's content is held as the XOR
of its bits' codes.

No link is lost:

* A document with too few non-empty blocks for the guarantee also joins on single shingles. A
  pair can only be missed if both documents have too few, and then both do so.
* A block shared by more than ``crowd`` documents (a passage that many texts carry, or a large
  group of near copies) gives no pairs at first. Documents with enough other blocks are found
  through those. The rest join again on single shingles, where only the least common of the
  shared ones are needed: a similar partner lacks at most a fifth of a document's shingles (at a
  threshold of 0.8). The groups that remain are compared with a few members at a time (the
  hubs), until all members that were not hubs are in one component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.blocks import free_memory, materialise, mix, shingle_sets, slices
from strata.llm.components import connected_components

# Blocks of a band's sketch as a share of its smallest set size; bands below SINGLE shingles
# use one block for each shingle.
BLOCK_SHARE = 0.34
SINGLE = 64
# Bits of the filter that tells which documents are in a candidate pair.
FILTER_BITS = 1 << 23
# Bits of the sketch that rules out most pairs of a crowd while they are made. A document's whole
# sketch, which rules out most others before their sets are compared, has 2 to 4 bits for each
# shingle and at least as many as this: a power of two, so that it folds into one of half its length.
SMALL_SKETCH = 256
# Shingles whose documents' keys one task compares at a time.
SHINGLES_PER_BUCKET = 1_500_000


def band_edges(threshold: float, largest: int = 1 << 40) -> list[int]:
    """Smallest set size of each band; sets that can link are in the same or adjacent bands."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(int(np.ceil(edges[-1] / threshold - 1e-9)))
    return edges


def _block_keys(shingles: np.ndarray, blocks: int) -> np.ndarray:
    """Keys of the non-empty blocks. Shingles whose bits coincide cancel out."""
    if not blocks:
        return mix(shingles + np.uint64(1))
    bits = shingles >> np.uint64(24)
    block = bits % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    block = block[order]
    first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    content = np.bitwise_xor.reduceat(mix(bits[order]), first)
    return mix(content[content != 0] ^ mix(block[first][content != 0]))


def _sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            sets = shingle_sets(data, offsets, size)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([np.add.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                pa.array([_sketch(s, max(SMALL_SKETCH, 1 << (2 * len(s)).bit_length())) for s in sets], pa.list_(pa.int64())),
                pa.array([_sketch(s, SMALL_SKETCH) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "mark", "second_mark", "sketch", "small"])
    return run


def _shingles_by_band(summary: DataFrame, threshold: float) -> np.ndarray:
    """How many shingles the documents of each size band have together."""
    edges = band_edges(threshold)
    sizes = summary.where("n_shingles > 0").groupBy("n_shingles").agg(F.sum("n_shingles").alias("total"))
    band = F.size(F.filter(F.lit(edges), lambda edge: edge <= F.col("n_shingles"))) - 1
    found = np.zeros(len(edges) + 1, np.int64)
    for row in sizes.groupBy(band.alias("band")).agg(F.sum("total").alias("total")).collect():
        found[row.band] = row.total
    return found


def _buckets_by_band(shingles: np.ndarray, threshold: float, buckets: int) -> np.ndarray:
    """Into how many buckets to deal the keys of each band: the fullest band's into ``buckets``, the others' into
    so few that theirs are about as large. Every bucket with one of a document's keys also gets its id."""
    # Documents also join in the next band. Small ones have a key for each shingle, others for each block.
    small = np.array([*band_edges(threshold), 1 << 40]) < SINGLE
    keys = (shingles + np.concatenate([[0], shingles[:-1]])) * np.where(small, 1, BLOCK_SHARE)
    return np.ceil(buckets * keys / max(keys.max(), 1) - 1e-9).clip(1).astype(np.int64)


def _signatures(threshold: float, size: int, buckets: int, single: bool, by_band: np.ndarray | None = None):
    """Block keys, packed by (band, bucket): one row holds the keys that a task found there.
    ``single``: keys of single shingles only. ``by_band``: the buckets of each band, if not all ``buckets``."""
    edges = np.array(band_edges(threshold))
    by_band = np.full(len(edges) + 1, buckets) if by_band is None else by_band

    def pack(keys, bands, owners, ids, slacks):
        keys, bands, owners = np.concatenate(keys), np.concatenate(bands), np.concatenate(owners)
        place = bands * buckets + (keys % by_band[bands // 2].astype(np.uint64)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
        ids, slacks, rows = np.array(ids, np.int64), np.array(slacks, np.int32), []
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            own = order[a:b]
            local, index = np.unique(owners[own], return_inverse=True)
            rows.append((int(place[own[0]]), (keys[own] >> np.uint64(32)).astype(np.uint32).tobytes(),
                         index.astype(np.uint32 if len(local) > 65535 else np.uint16).tobytes(),
                         ids[local].tobytes(), slacks[local].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4))],
            ["place", "keys", "owners", "ids", "slacks"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bands, owners, ids, slacks, held, seen = [], [], [], [], [], 0, set()
        for batch, data, offsets in slices(batches):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), shingle_sets(data, offsets, size)):
                n = len(own)
                mark = (n, int(np.bitwise_xor.reduce(own))) if n else None
                if not n or doc_id is None or mark in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(mark)
                band = int(np.searchsorted(edges, n, "right")) - 1
                for level in (band, band + 1):
                    largest = n / threshold if level > band else min(n / threshold, edges[level + 1] - 1)
                    if level > band and largest < edges[level]:
                        continue
                    differ = int((1 - threshold) / (1 + threshold) * (n + largest) + 1e-6)
                    blocks = 0 if single or edges[level] < SINGLE else int(np.ceil(BLOCK_SHARE * edges[level]))
                    own_keys = _block_keys(own, blocks)
                    for found, kind in ((own_keys, 0), (_block_keys(own, 0), 1)):
                        if kind and len(own_keys) > differ:
                            continue
                        keys.append(found)
                        bands.append(np.full(len(found), 2 * level + kind))
                        owners.append(np.full(len(found), len(ids)))
                        ids.append(doc_id)
                        spare = len(found) - (differ if found is own_keys and blocks else int((1 - threshold) * n + 1e-6))
                        slacks.append(spare)
                        held += len(found)
            if held > 700_000:
                yield pack(keys, bands, owners, ids, slacks)
                keys, bands, owners, ids, slacks, held = [], [], [], [], [], 0
        if held:
            yield pack(keys, bands, owners, ids, slacks)
    return run


def _meetings(crowd: int):
    """Documents that share a key in one (band, bucket): pairs, or the members of crowds."""
    def run(table: pa.Table) -> pa.Table:
        free_memory()
        rows = table.to_pydict()
        keys = np.concatenate([np.frombuffer(k, np.uint32) for k in rows["keys"]])
        ids, slacks = [], []
        for key, owner, own_ids, own_slacks in zip(rows["keys"], rows["owners"], rows["ids"], rows["slacks"]):
            index = np.frombuffer(owner, np.uint16 if len(owner) * 2 == len(key) else np.uint32)
            ids.append(np.frombuffer(own_ids, np.int64)[index])
            slacks.append(np.frombuffer(own_slacks, np.int32)[index])
        ids, slacks = np.concatenate(ids), np.concatenate(slacks)
        order = np.lexsort((ids, keys))
        keys, ids, slacks = keys[order], ids[order], slacks[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids, slacks = keys[fresh], ids[fresh], slacks[fresh]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count = np.diff(first, append=len(keys))
        position = np.arange(len(keys)) - np.repeat(first, count)
        size = np.repeat(count, count)
        pairs = [np.zeros((0, 2), np.int64)]
        for step in range(1, crowd):
            left = np.flatnonzero((size <= crowd) & (position + step < size))
            pairs.append(np.stack([ids[left], ids[left + step]], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        many = np.flatnonzero(size > crowd)
        group = (int(rows["place"][0]) << 32) + keys[many].astype(np.int64)
        none = pa.nulls(len(pairs), pa.int64())
        return pa.table({
            "a": pa.array(np.concatenate([pairs[:, 0], ids[many]])),
            "b": pa.chunked_array([pairs[:, 1], pa.nulls(len(many), pa.int64())]),
            "crowd": pa.chunked_array([none, group]),
            "members": pa.chunked_array([none, size[many]]),
            "slack": pa.chunked_array([none, slacks[many].astype(np.int64)]),
            "band": pa.array(np.full(len(pairs) + len(many), rows["place"][0]))})
    return run


def _chosen(batches: Iterable[pa.RecordBatch], bits: np.ndarray, others: bool = False) -> Iterator[pa.RecordBatch]:
    """The rows whose document's bit is set in the filter, or all others."""
    for batch in batches:
        ids = batch.column("doc_id")
        slot = _slots(ids.fill_null(0))
        hit = ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool) & ~np.asarray(ids.is_null())
        yield batch.filter(pa.array(hit != others))


def _slots(ids: pa.Array) -> np.ndarray:
    return (mix(np.asarray(ids).astype(np.int64).view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            sets = shingle_sets(data, offsets, size)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["doc_id", "shingles"])
    return run


def _filter_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the filter that a task's documents set, at most FILTER_BITS / 8 rows."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        slot = _slots(batch.column(0))
        np.bitwise_or.at(bits, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
    at = np.flatnonzero(bits)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(bits[at].astype(np.int32))], ["at", "byte"])


def _filter(ids: DataFrame) -> Broadcast:
    """A filter of fixed size over one column of ids, for all tasks: every id's bit is set."""
    slots = ids.mapInArrow(_filter_slots, "at int, byte int").groupBy("at").agg(F.expr("bit_or(byte)").alias("byte"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    found = slots.toArrow()
    bits[found.column("at").to_numpy()] = found.column("byte").to_numpy()
    return ids.sparkSession.sparkContext.broadcast(bits)


def _scan(docs: DataFrame, ids: DataFrame, step, schema: str) -> DataFrame:
    """Apply an Arrow step to the documents whose id is in ``ids``, and perhaps to a few others: they
    are picked during the scan, so their texts don't move."""
    shared = _filter(ids)
    return docs.mapInArrow(lambda batches: step(_chosen(batches, shared.value)), schema)


def _among(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of documents that are in a pair, and perhaps a few others, so that few rows are shuffled."""
    shared = _filter(pairs.select(F.explode(F.array("a", "b"))))
    return rows.mapInArrow(lambda batches: _chosen(batches, shared.value), rows.schema)


def _alike(sketch_a: Column, sketch_b: Column, threshold: float) -> Column:
    """Whether two sketches, of sets with n_a and n_b shingles, differ in no more bits than similar sets can."""
    bits = F.zip_with(sketch_a, sketch_b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    most = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return F.aggregate(bits, F.lit(0), lambda x, y: x + y) <= most


def _near(summary: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sketches don't differ in more bits than similar sets can."""
    known = _among(summary, pairs)
    for x in "ab":
        own = known.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        pairs = pairs.join(own, x)
    pairs = pairs.where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-6)
    width = F.least(F.size("sketch_a"), F.size("sketch_b"))

    def folded(sketch: str) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, width), F.slice(sketch, width + 1, width), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > width, halves).otherwise(F.col(sketch))

    return pairs.where(_alike(folded("sketch_a"), folded("sketch_b"), threshold)).select("a", "b").distinct()


def verified(sets: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""
    sets = _among(sets, pairs)
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").where(common * 1_000_000 >= union * round(threshold * 1_000_000)) \
        .select("a", "b").distinct()


def _uncertain(met: DataFrame, buckets: int) -> DataFrame:
    """Documents (a) with so many keys in crowds that the others don't suffice to find every partner."""
    keys = met.where("crowd is not null").groupBy(F.floor(F.col("band") / buckets).alias("band"), "a")
    return keys.agg(F.count(F.lit(1)).alias("blocked"), F.max("slack").alias("slack")).where("blocked >= slack").select("a")


def _least_common(met: DataFrame, buckets: int) -> DataFrame:
    """Of each uncertain document's crowds the smallest ones, as many as a similar partner can lack
    and one more: ordered alike for all documents, two similar ones have one of these in common.
    ``blocked``: how many of the document's shingles are in crowds."""
    document = Window.partitionBy("band", "a")
    met = met.where("crowd is not null").withColumn("band", F.floor(F.col("band") / buckets))
    return met.withColumn("rank", F.row_number().over(document.orderBy("members", "crowd"))) \
        .withColumn("blocked", F.count(F.lit(1)).over(document)) \
        .where("blocked >= slack and rank <= blocked - slack + 1") \
        .select("crowd", "a", "blocked")


def _distinct_crowds(crowds: DataFrame) -> DataFrame:
    """One of all crowds with the same members: the shingles of a passage that many texts carry."""
    member = F.xxhash64("a", "blocked")
    alike = crowds.groupBy("crowd").agg(F.count(F.lit(1)).alias("members"), F.expr("bit_xor(xxhash64(a, blocked))").alias("mark"),
                                        F.sum(F.shiftright(member, 20)).alias("second_mark"))
    kept = alike.where("members > 1").groupBy("members", "mark", "second_mark").agg(F.min("crowd").alias("crowd"))
    return crowds.join(kept.select("crowd"), "crowd", "left_semi")


def _hub_pairs(crowds: DataFrame, components: DataFrame, hubs: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(pairs of each open crowd's next hubs with members of other components, open crowds with
    those hubs struck off). About ``hubs`` of them come from the crowd's rarest components and
    none from its largest, so a large group of near copies is never compared with itself."""
    labelled = crowds.join(components.withColumnRenamed("node", "a"), "a", "left") \
        .withColumn("component", F.coalesce("component", "a"))
    parts = labelled.where(~F.col("hub")).groupBy("crowd", "component").agg(
        F.count(F.lit(1)).alias("waiting"), F.min("a").alias("next"))
    rarest = Window.partitionBy("crowd").orderBy("waiting", "next")
    parts = parts.withColumn("before", F.sum("waiting").over(rarest) - F.col("waiting")) \
        .withColumn("after", F.lead("next").over(rarest))
    chosen = parts.where(F.col("after").isNotNull() & (F.col("before") < hubs))
    crowds = labelled.join(chosen.select("crowd").distinct(), "crowd", "left_semi") \
        .join(chosen.select("crowd", "component", "waiting", "next"), ["crowd", "component"], "left")
    fresh = ~F.col("hub") & F.coalesce((F.col("waiting") <= hubs) | (F.col("a") == F.col("next")), F.lit(False))
    crowds = materialise(crowds.select("crowd", "a", "n_a", "blocked", "small", "component", "hub", fresh.alias("fresh")), "crowds")
    news = crowds.where("fresh").select("crowd", F.col("a").alias("b"), F.col("n_a").alias("n_b"), F.col("blocked").alias("blocked_b"),
                                        F.col("small").alias("small_b"), F.col("component").alias("component_b"))
    common = F.least("blocked", "blocked_b")
    enough = common * (1 + threshold) + 1e-6 >= (F.col("n_a") + F.col("n_b")) * threshold
    pairs = crowds.join(news, "crowd").where((F.col("component") != F.col("component_b")) & enough
                                             & _alike(F.col("small"), F.col("small_b"), threshold)) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return materialise(pairs, "pairs"), \
        crowds.select("crowd", "a", "n_a", "blocked", "small", (F.col("hub") | F.col("fresh")).alias("hub"))


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, crowd: int = 8) -> DataFrame:
    """Group documents (doc_id, text) linked by Jaccard similarity of word shingles.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest doc_id reachable over links, itself included. A NULL, empty
    or blank text has no shingles and links with nothing; rows sharing an id count as one
    document; a row without an id has no component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    summary = materialise(docs.mapInArrow(_summaries(size),
                                          "doc_id long, n_shingles long, mark long, second_mark long, sketch array<long>, small array<long>"), "summaries")
    same = summary.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "mark", "second_mark") \
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    copies = materialise(summary.drop("sketch", "small").join(same, ["n_shingles", "mark", "second_mark"]).where("doc_id <> first")
                         .select("doc_id", "first").distinct(), "copies")
    shingles = _shingles_by_band(summary, threshold)
    buckets = max(1, int(shingles.sum()) // SHINGLES_PER_BUCKET)
    keys = "place long, keys binary, owners binary, ids binary, slacks binary"

    def meet(signatures: DataFrame) -> DataFrame:
        return materialise(signatures.groupBy("place").applyInArrow(
            _meetings(crowd), "a long, b long, crowd long, members long, slack long, band long"), "meetings")

    def original(frame: DataFrame, *columns: str) -> DataFrame:
        for c in columns:
            frame = frame.join(copies.select(F.col("doc_id").alias(c), F.col("first").alias("_first")), c, "left") \
                .withColumn(c, F.coalesce("_first", c)).drop("_first")
        return frame

    by_band = _buckets_by_band(shingles, threshold, buckets)
    met = meet(docs.mapInArrow(_signatures(threshold, size, buckets, False, by_band), keys))
    again = meet(_scan(docs, _uncertain(met, buckets), _signatures(threshold, size, buckets, True), keys))
    pairs = original(met.unionByName(again).where("b is not null").select("a", "b").distinct(), "a", "b").where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = materialise(_near(summary, pairs, threshold), "pairs")
    crowds = materialise(original(_least_common(again, buckets), "a").distinct(), "crowds")
    small = _among(summary, crowds.select("a", F.col("a").alias("b"))).select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), "small")
    crowds = materialise(_distinct_crowds(crowds).join(small, "a").withColumn("hub", F.lit(False)), "crowds")
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowds.select(F.col("a").alias("doc_id")))
    sets = materialise(_scan(docs, members, _sets(size), "doc_id long, shingles array<long>"), "shingle-sets")
    links = materialise(verified(sets, pairs, threshold), "links")
    components = materialise(connected_components(links), "components")
    hubs = 1
    while True:
        pairs, crowds = _hub_pairs(crowds, components, hubs, threshold)
        hubs = min(16 * hubs, 1 << 30)
        if crowds.isEmpty():
            break
        if pairs.isEmpty():
            continue
        found = verified(sets, _near(summary, pairs, threshold), threshold)
        links = materialise(links.unionByName(found), "links")
        components = materialise(connected_components(links), "components")

    nodes = components.unionByName(copies.join(components, copies["first"] == components["node"], "left")
                                   .select(F.col("doc_id").alias("node"), F.coalesce("component", "first").alias("component")))
    nodes = nodes.groupBy("node").agg(F.min("component").alias("component"))
    return summary.select("doc_id", "n_shingles").join(nodes, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents without near copies: of each group that ``similar_documents`` found the one with
    the smallest id stays. Documents without an id stay; all columns are kept. Only documents that
    are probably removed are shuffled."""
    removed = groups.where("doc_id <> component_id").select("doc_id").distinct()
    shared = _filter(removed)
    sure = docs.mapInArrow(lambda batches: _chosen(batches, shared.value, others=True), docs.schema)
    unsure = docs.mapInArrow(lambda batches: _chosen(batches, shared.value), docs.schema)
    return sure.unionByName(unsure.join(removed, "doc_id", "left_anti").select(*docs.columns))
