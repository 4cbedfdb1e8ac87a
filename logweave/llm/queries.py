"""Jobs of (spark, tables folder) that run each operator over its whole table with production parameters.

A tables folder holds documents, labels and embeddings as Parquet. The
environment variable TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    bit_sliced_search,
    mixing,
    packing,
    passages,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    vector_search,
)
from logweave.sources.tables import documents, read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, with sources weighing 5, 2 and 1 in turn."""
    docs = documents(spark, root)
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hex, and the smallest doc_id of its near duplicates."""
    found = simhash.near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.token_counts(documents(spark, root), tokenizer_file())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels; the rest is held out for evaluation."""
    docs = documents(spark, root)
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    scored = quality_model.score_quality(docs, read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards of equal count, equal texts together."""
    placed = sharding.shard_documents(documents(spark, root))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def top_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings with the largest inner product with every fiftieth one, in units of 1/256."""
    return bit_sliced_search.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(documents(spark, root), read_table(spark, root, "labels"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*base)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with one of a smaller doc_id."""
    return passages.repeated_passages(documents(spark, root))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return packing.pack(documents(spark, root), tokenizer_file())
