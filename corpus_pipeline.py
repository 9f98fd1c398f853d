"""Turning raw documents into packed training sequences.

``run(spark, root)`` reads ``<root>/documents.parquet`` (with ``labels`` and ``benchmark`` beside it)
and applies the stages in order. Every stage's result is written as Parquet to the session's
checkpoint folder and read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, language_id, packing, parity_join, quality
from strata.llm.blocks import materialise
from strata.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5."""
    model = quality.train(docs, read_table(spark, root, "labels"))
    return quality.score(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is in no language that the corpus names: the code of such a text is longer
    than the text, whichever language it is taken for."""
    found = language_id.identify(docs, language_id.train(docs))
    known = (found.lang_pred != language_id.UNKNOWN) & (found.score >= 0.5) & (found.bits_per_byte < 8)
    return found.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return parity_join.one_of_each_group(docs, materialise(parity_join.similar_documents(docs), "groups"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; the tokenizer is ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
