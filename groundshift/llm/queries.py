"""Corpus queries over a table folder. Each applies one operator, with its usual settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundshift.llm import contamination, language, neardup, neighbours, pieces, quality, secrets, substring, token_counts, token_shards, warc
from groundshift.session import checkpointed, fresh_output_dir
from groundshift.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; every fourth document is held out of the models."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs, fold(4) != 2)
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = checkpointed(language.identify(docs, model), "languages")
    found = language.accept(found, fold(4) != 2)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as counts and digests."""
    return pieces.digest_documents(read_table(spark, tables_dir, "documents"), piece_model())


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """Quality trees learned from the labelled documents outside the held-out third."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, labels, fold(3) != 1)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; every third document is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score_documents(docs, quality_model(spark, docs, tables_dir))
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, with the one of each group that stays."""
    return neardup.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document holds, as counts and a digest."""
    found = substring.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document: counts of the fixed forms, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find(docs, secrets.train(secrets.labelled_tokens(docs)))
    counts = [secrets.count("base", kind).alias(f"n_{kind}") for kind in secrets.FORMS]
    everything = secrets.listed(F.array_sort(F.concat("base", "added"))).alias("spans")
    return found.select("doc_id", *counts, F.sha2(secrets.listed("base"), 256).alias("base_sha256"), everything)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item, the place and the similarity."""
    found = contamination.find(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("doc_key")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product, among all others."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_shards_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as 1024-token sequences in shuffled training order, one row for each fixed-stride shard file."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = fresh_output_dir(spark, "token_shards")
    files = token_shards.write_in_parts(read_table(spark, tables_dir, "documents"), ranks, 1, folder)
    return token_shards.read_back(files, folder).withColumn("folder", F.lit(folder))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives, with repeated payloads stored once."""
    return warc.archive(read_table(spark, tables_dir, "pages"))


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 2,048 tokens.

    ``cache`` is the folder of stored counts that runs share; without it, a run starts with none.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer, cache or fresh_output_dir(spark, "token_counts"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
