"""Token counts against the tokenizer's own encoding."""

import os
import random

import pytest
from tokenizers import Tokenizer

from strata.llm.jobs import document_token_counts
from strata.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_encoding(spark, tokenizer):
    rng = random.Random(8)
    pieces = [*"abcXYZ019  ,.'!\n\té́İΣςß中\x1c\x85\x00ﬁ𝔸😀", "'s", "'LL", "hello ", "The ", "<|endoftext|>", "<|startoftext|>", "<|end", "　"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 80))) for _ in range(3000)]
    texts += [chr(c) + "a" + chr(c) + " b" for c in range(1, 0x2100)] + ["", " ", "long" * 20000, "word, " * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 as n_tokens").repartition(4)
    want = [len(e.ids) for e in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    rows = {r.doc_id: r for r in count_tokens(docs, tokenizer).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == want
    assert [rows[i].n_bytes for i in range(len(texts))] == [len(t.encode()) for t in texts]


def test_odd_rows_and_whole_table(spark, tokenizer, small_root):
    docs = spark.createDataFrame([(1, None), (None, "Hello"), (None, "Hello")], "doc_id long, text string")
    assert sorted(map(tuple, count_tokens(docs, tokenizer).collect()), key=str) == [(1, 0, 0), (None, 5, 1), (None, 5, 1)]
    assert count_tokens(docs.limit(0), tokenizer).count() == 0
    assert document_token_counts(spark, small_root).where("over_limit = (n_tokens > 2048) and n_tokens <= n_bytes").count() \
        == spark.read.parquet(f"{small_root}/documents.parquet").count()


def test_a_tokenizer_that_keeps_space_is_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
