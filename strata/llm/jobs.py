"""Jobs over the stored tables: each reads ``<root>/<table>.parquet`` and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (decontamination, language_id, ngram_model, packing, parity_join, quality, sharding, token_counts, toxicity, warc,
                        whitening)
from strata.llm.blocks import held_out
from strata.session import work_dir
from strata.sources.tables import read_table

SHARDS = 24
# Documents with more tokens don't fit into a model's window.
TOKEN_LIMIT = 2048


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity 0.8 or more."""
    return parity_join.similar_documents(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled toxic, learned from four fifths of the rows."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out"))
    labels = read_table(spark, root, "labels").where(~held_out("doc_id", 5, 0))
    lexicon = toxicity.train(docs.where("not held_out"), labels)
    return toxicity.score(docs, lexicon).select("doc_id", "held_out", "score", "predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, 0 to 1, and whether a filter at 0.5 keeps it."""
    docs = read_table(spark, root, "documents")
    scored = quality.score(docs, quality.train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("keep"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out("doc_id", 10, 0).alias("held_out"))
    return ngram_model.score(docs)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where documents contain a benchmark item, with up to a tenth of it edited."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files and return the archive's index, one row per page."""
    path = f"{work_dir(spark, 'archive')}/warc"
    warc.write_pages(read_table(spark, root, "pages"), path)
    return warc.page_index(warc.read_records(spark, path))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; each piece with a checksum of its ids.
    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, root, "documents"), tokenizer) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents on 24 shards by their id, and say where they go with one shard more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.place(F.col("doc_id"), sharding.even_tree(SHARDS))["shard"].alias("shard"),
        sharding.place(F.col("doc_id"), sharding.even_tree(SHARDS + 1))["shard"].alias("grown_shard"))
    return sharding.with_slots(docs, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether that is more than a model reads at once.
    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the four directions in which embeddings vary most, scaled to unit variance;
    one row per embedding and direction, with the share of all variance that the direction explains."""
    vectors = read_table(spark, root, "embeddings")
    model = whitening.fit(vectors)
    shares = (model.variances / model.trace).tolist() if model else []
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.lit(shares).cast("array<double>") if shares else F.array().cast("array<double>"), F.col("place") + 1)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"), "deviation",
                       "whitened", explained.alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))
