"""Operators on small made-up tables: exact round trips, brute force, and odd rows."""

import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, fingerprints, language_id, packing, sharding, toxicity, warc
from strata.llm.components import connected_components

ODD = [(1, None), (2, ""), (3, "  \n "), (4, "é"), (5, "a b"), (6, "a b"), (7, "word " * 3000), (None, "x y")]


def frame(spark, rows=ODD, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({k: F.lit(v) for k, v in more.items()})


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 110)}}


def test_shards_give_rows_only_to_a_new_one(spark):
    rows = spark.range(3000).select("id", sharding.place(F.col("id"), sharding.even_tree(24))["shard"].alias("old"),
                                    sharding.place(F.col("id"), sharding.even_tree(25))["shard"].alias("new"))
    found = sharding.with_slots(rows, "old", "id").collect()
    moved = [r for r in found if r.old != r.new]
    assert {r.new for r in moved} == {24} and 60 < len(moved) < 190
    for shard in range(24):
        slots = sorted(r.slot for r in found if r.old == shard)
        assert slots == list(range(len(slots))) and 70 < len(slots) < 190


def test_a_shift_of_weight_stays_in_its_part_of_the_tree(spark):
    def tree(*weights):
        return {"north": {"a": {0: weights[0], 1: weights[1]}, "b": {2: weights[2]}}, "south": {"a": {3: 1.0}, "c": {4: 2.0, 5: 1.0}}}
    places = [sharding.place(F.col("id"), tree(*w)).alias(n) for n, w in
              {"old": (1.0, 1.0, 2.0), "rack": (0.5, 1.5, 2.0), "region": (1.0, 2.0, 1.0)}.items()]
    rows = spark.range(4000).select(*places).collect()
    for r in rows:
        assert r.old[:2] == r.rack[:2] and r.old.region == r.region.region
        assert r.old.region == "north" or r.old == r.rack == r.region
    assert all(any(r.old != r[n] for r in rows) for n in ("rack", "region"))
    for shard, weight in enumerate((1, 1, 2, 1, 2, 1)):
        assert sum(r.old.shard == shard for r in rows) == pytest.approx(500 * weight, rel=0.2)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    rng = random.Random(4)
    rows = [(i, f"s{i % 3}" if i % 7 else None, None if i == 3 else "  it's <|endoftext|> é\n\n".join(
        str(rng.randrange(10 ** 6)) for _ in range(rng.choice([0, 1, 40, 900])))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("queue", F.lit(1)).repartition(3)
    pieces = packing.pack(docs, tokenizer, window=4096).collect()
    texts, sequences = {}, {}
    for p in pieces:
        texts.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for i, _, text in rows:
        assert sum((v for _, v in sorted(texts[i].items())), []) == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at == 1024 or at & (at - 1) == 0 and at < 1024
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_fingerprints_add_up(spark):
    rows = [("a line of text\nand another one", "and another one\na line of text", "a line of text", "and another one"), (None, "", "", None)]
    wide = spark.createDataFrame(rows, "whole string, turned string, one string, two string")
    for c in ("whole", "turned", "one", "two"):
        wide = fingerprints.with_fingerprint(wide, c, f"f_{c}")
    got = wide.select("f_whole", "f_turned", fingerprints.combined(F.col("f_one"), F.col("f_two")).alias("sum"),
                      fingerprints.combined(F.col("f_whole"), F.col("f_two"), insert=False).alias("less"), "f_one",
                      fingerprints.likeness(F.col("f_whole"), F.col("f_one")).alias("near")).collect()
    for r in got:
        assert r.f_whole == r.f_turned == r["sum"] and r.less == r.f_one
    assert 0.1 < got[0].near < 1 and got[1].near == 1 and set(got[1].f_one) == {"0"}


def test_archives_are_valid_and_read_alike_in_any_split(spark, tmp_path):
    rng = random.Random(5)
    big = "".join(rng.choice("abcdefgh <>") for _ in range(5000))
    pages = [(1, "http://a/ä b\n", big), (2, None, big), (9, "u", big), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (-6, "u", "")]
    path = f"{tmp_path}/w"
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    data = b"".join(open(f"{path}/{f}", "rb").read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(pages)
    expected = {(i, len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(),
                 "revisit" if i in (1, 2) else "response", 9 if i in (1, 2) else None) for i, _, t in pages}
    for split in (100, 1 << 24):
        assert {tuple(r) for r in warc.page_index(warc.read_records(spark, path, split)).collect()} == expected


def test_false_magic_is_no_record():
    class File(io.BytesIO):
        def read_at(self, n, at):
            return self.getvalue()[at:at + n]
    whole = warc.page_record(1, "u", warc.MAGIC * 50, None, "2025-01-01T00:00:00Z")
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    data = b"junk" + warc.MAGIC + b"junk" + stored.compress(whole) + stored.flush() + warc.member(whole)
    found = [r for cut in range(0, len(data), 7) for r in warc.records_in(File(data), len(data), cut, min(cut + 7, len(data)))]
    assert [d for _, d in found if d == whole] == [whole] * 2 and len(found) == 2


def test_passages_with_edits_are_found_and_others_not(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [(i, text(30)) for i in range(5)] + [(8, None), (9, "tiny")]
    edited = items[1][1][:50] + "zz" + items[1][1][53:]
    docs = ODD + [(20, text(50) + " " + items[0][1].upper() + " " + text(9)), (21, edited), (22, items[2][1][:90]), (23, text(400))]
    found = decontamination.find_passages(frame(spark, docs, item_id=1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(20, 0), (21, 1)}
    first = next(r for r in found if r.doc_id == 20)
    assert first.edits == 0 and dict(docs)[20][first.start:first.end].lower() == items[0][1]
    clean = decontamination.without_passages(frame(spark, docs, item_id=1), spark.createDataFrame(items, "item_id long, text string"))
    assert clean.count() == len(docs) - 2 and clean.columns == ["doc_id", "text", "item_id"]


def test_passages_among_many_texts_and_items():
    rng = random.Random(9)
    text = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(24))
    items = decontamination.Items([(i, text()) for i in range(30_000)], 0.1)
    texts = [text() for _ in range(400)]
    texts[390] += items.texts[29_000].tobytes().decode()
    offsets = np.cumsum([0, *map(len, texts)])
    assert items.search(np.frombuffer("".join(texts).encode(), np.uint8), offsets) == [(390, 29_000, 24, 48, 0)]


def test_languages(spark):
    rng = random.Random(7)
    say = lambda words: " ".join(rng.choice(words) for _ in range(20))
    one, two = ["the", "house", "and", "of", "water"], ["das", "haus", "und", "über", "wasser"]
    rows = [(i, say(one if i % 2 else two), "en" if i % 2 else "de") for i in range(80)]
    model = language_id.train(spark.createDataFrame([*rows, (99, "x", None)], "doc_id long, text string, lang string"))
    asked = frame(spark, [(i, say(one if i % 2 else two)) for i in range(40)] + [(50, None), (51, "12 !"), (52, "")], score=5)
    for r in language_id.identify(asked, model).collect():
        assert r.lang_pred == ("und" if r.doc_id >= 50 else "en" if r.doc_id % 2 else "de") and 0 <= r.score <= 1


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(8)  # words are made up for the test
    plain, rude = [f"wort{i}" for i in range(60)], ["grumpf", "blarg", "snorkly"]
    rows = [(i, " ".join(rng.choice(plain) for _ in range(30)) + (f" {rng.choice(rude)}! {rng.choice(rude)}" if i % 4 == 0 else "")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    lexicon = toxicity.train(frame(spark, rows[:200]), labels)
    got = {r.doc_id: r for r in toxicity.score(frame(spark, rows[200:] + [(400, None)], predicted=7), lexicon).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(200, 300)) and got[400].predicted == 0
