"""Prepare the documents of a folder for language-model training, stage by stage.

Each stage reads what the one before has kept, from Parquet. Run it with
``run(spark, folder)``; the result is the last stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.llm import copies, near_copies, packing, private_data, quality
from pomona.llm.queries import tokenizer_file
from pomona.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without enough text of their own, and lines that a host's documents share."""
    return quality.cleaned(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return copies.without_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar texts."""
    return near_copies.without_near_copies(docs)


def private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return private_data.redacted(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with documents that resemble each other."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near duplicates", near_duplicates),
    ("private data", private_spans),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Stages are written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
