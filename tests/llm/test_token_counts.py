"""Token counts against the tokenizer library, and what the cache holds after each run."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groundshift.llm import token_counts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, digest string, n_tokens string"
#: Made-up texts that spacing, case, accents, special tokens and uncommon white space could upset.
TEXTS = [None, "", "  \t\n", "One two", "one\n TWO ", "<|endoftext|> x", "<|ENDOFTEXT|> X", "Étude ÉTUDE", "a\x1cb　c\xa0d\x85e", "ΟΔΟΣ ΟΔΟΣ's", "x" * 70_000, "ab1 " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, "One two", "x", None), (None, "one two", "x", None)], SCHEMA)


def test_counts_equal_the_library(docs, tmp_path):
    library = Tokenizer.from_file(TOKENIZER)
    got = token_counts.count_tokens(docs, TOKENIZER, f"{tmp_path}/cache").collect()
    want = [(r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_a_later_run_counts_only_new_texts(spark, docs, tmp_path, monkeypatch):
    cache = f"{tmp_path}/cache"
    first = token_counts.count_tokens(docs, TOKENIZER, cache).count()
    stored = spark.read.parquet(cache).select("digest").distinct().count()
    assert first == len(TEXTS) + 2 and stored == docs.select(token_counts.content_digest(F.coalesce("text", F.lit("")))).distinct().count()
    more = spark.createDataFrame([(1, "ONE  two"), (2, "three")], "doc_id long, text string")
    monkeypatch.setattr(token_counts, "BROADCAST_ROWS", 0)  # joins by shuffle give the same
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(more, TOKENIZER, cache).collect()} == {1: 2, 2: 1}
    assert spark.read.parquet(cache).select("digest").distinct().count() == stored + 1


def test_no_documents(spark, tmp_path):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), TOKENIZER, f"{tmp_path}/cache").count() == 0
