"""The corpus operators over the tables of a folder, with production settings. Each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm import archives, codebooks, context_tree, copies, language, licences, merkle, near_copies, packing, pieces, private_data, quality, repeats
from pomona.session import scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which language is each document, judged by its text alone?"""
    return language.predicted(_documents(spark, folder))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that an earlier document has?"""
    out = repeats.without_repeats(_documents(spark, folder), digest=True)
    return out.select("doc_id", "n_words", "n_removed", F.lower(F.hex("kept")).alias("kept_sha256"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are the same but for white space, and which of them stays?"""
    return copies.grouped(_documents(spark, folder))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document hold personal data or credentials?"""
    return private_data.found(_documents(spark, folder))


def segment_with_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """A varied segmentation of each document into pieces, and whether decoding restores its text."""
    return pieces.segmented(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def pack_by_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences?"""
    return packing.packed(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are linked by sharing at least four fifths of their word pairs?"""
    return near_copies.grouped(_documents(spark, folder), words=2)


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Under which licence is each web page and document, by its own notice or that of a directory above it?"""
    pages = licences.page_files(spark.read.parquet(f"{folder}/pages.parquet"))
    files = pages.unionByName(licences.document_files(_documents(spark, folder)), allowMissingColumns=True)
    return licences.licensed(files).drop("text")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document under models of the corpus's bytes and words?"""
    return context_tree.scored(_documents(spark, folder))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold enough text of their own?"""
    return quality.judged(_documents(spark, folder))


def audit_changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Does the documents' Merkle manifest show which rows of a changed copy differ? In the copy, about every seventh document has one character more."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return merkle.audited(_documents(spark, folder), {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What do the web archives of all pages hold, as read back from their files?"""
    out = scratch_path(spark, "archives")
    archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return archives.read_archives(spark, out, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which four codebook entries stand for each vector, and how far are they from it?"""
    return codebooks.compressed(spark.read.parquet(f"{folder}/embeddings.parquet"))
