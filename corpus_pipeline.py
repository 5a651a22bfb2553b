"""Prepare a corpus for training: from raw documents to packed batches.

Each stage takes the documents that the one before it left, as (spark, docs,
source_dir), and returns a DataFrame.  Its result is written before the next
stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sumario.llm import length_buckets, ngram_join, quality, secrets, source_mix
from sumario.llm.common import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifiers reject."""
    return quality.good_documents(docs, read(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by marks."""
    masked = secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(*[F.col(f"`{column}`") for column in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return source_mix.repeated(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deal the documents into padded batches."""
    return length_buckets.packed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"stage-{number}")
    return docs
