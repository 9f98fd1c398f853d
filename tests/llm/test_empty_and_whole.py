"""The jobs on empty tables, the quality classifier, and the corpus pipeline as a whole. All texts are made up."""

import os
import random

import pytest

import corpus_pipeline
from strata.llm import decontamination, jobs, language_id, ngram_model, quality
from strata.sources.tables import read_table

JOBS = [jobs.similar_document_groups, jobs.document_languages, jobs.toxicity_scores, jobs.quality_scores, jobs.language_model_scores,
        jobs.benchmark_passages, jobs.archived_pages, jobs.packed_documents, jobs.sharded_documents, jobs.document_token_counts,
        jobs.whitened_embeddings, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_root(spark, small_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        read_table(spark, small_root, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__}.{job.__name__}")
def test_empty_tables_give_empty_results(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, True, "a b"), (2, True, None)], "doc_id long, held_out boolean, text string")
    rows = ngram_model.score(docs).collect()
    assert sorted(map(tuple, rows)) == [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]


def test_quality_of_texts_not_seen_before(spark):
    rng = random.Random(3)
    words = ["river", "stone", "garden", "morning", "letter", "window", "silver", "answer"]

    def text(good):
        if good:
            return ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(12)) + "."
        return "".join(rng.choice("#$%&/()=?!{}[]|0123456789 ") for _ in range(600))

    rows = [(i, text(i % 2), "web", "en", 600) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    asked = docs.where("doc_id >= 400").unionByName(spark.createDataFrame([(900, None, None, None, None)], docs.schema))
    got = {r.doc_id: r.quality_score for r in quality.score(asked, quality.train(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(400, 600)) >= 196 and 0 <= got[900] <= 1


def test_unlearned_languages_and_noise_leave_the_pipeline(spark):
    rng = random.Random(4)
    say = lambda words: " ".join(rng.choice(words) for _ in range(40))
    rows = [(i, say(["the", "house", "and", "of", "water", "under"] if i % 2 else ["das", "haus", "und", "über", "wasser"]), "en" if i % 2 else "de")
            for i in range(80)]
    strange = ["".join(rng.choice("bcdfghjklmnpqrstvwxz ") for _ in range(300)), "дом и вода под мостом " * 8, "12 !", None]
    docs = spark.createDataFrame([*rows, *((100 + i, text, None) for i, text in enumerate(strange))], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.selectExpr("*", "'x' as _letters"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80)) and kept.columns == ["doc_id", "text", "lang", "_letters"]
    assert language_id.identify(docs, language_id.train(docs.where("lang is null"))).where("lang_pred <> 'und'").count() == 0


def test_edited_items_of_every_length_are_found(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    items = [(size, letters(size)) for size in range(5, 90)]
    docs = []
    for size, item in items:
        at = list(item)
        for place in rng.sample(range(size), size // 10):
            at[place] = "#"
        docs.append((size, f"{letters(200)} {''.join(at)} {letters(100)}"))
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(size, size) for size, _ in items}
    assert all(r.edits <= r.item_id // 10 for r in found)


def test_the_pipeline_keeps_good_documents_once(spark, small_root):
    docs, kept = read_table(spark, small_root, "documents"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.materialise(stage(spark, docs, small_root), "stage")
        assert before // 3 < docs.count() <= before and docs.columns == read_table(spark, small_root, "documents").columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert packed.select("doc_id").distinct().count() == docs.count() and os.environ["TOKENIZER_DIR"]
