"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a table that is
written as Parquet and read by the next one. All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import mixing, packing, passages, quality_rules, simhash
from logweave.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from logweave.session import stored
from logweave.sources.tables import documents, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.kept_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has too, and bring the text length up to date."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight: documents appear once, twice or not at all."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens into sequences of 1024."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
