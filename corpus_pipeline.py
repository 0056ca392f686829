"""Prepare a table of documents for training: identify, deduplicate, redact, mix and pack.

Every stage takes the documents that its predecessor kept, as a table that was
written and read again, and returns documents with the same columns. The last
one returns where each document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.language_id import keep_identified
from shelfmark.llm.mixing import mix_documents
from shelfmark.llm.ngram_join import first_of_each_group
from shelfmark.llm.packing import packed_documents
from shelfmark.llm.secret_scan import redact_secrets
from shelfmark.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without letters, or in no language that is recognised, go."""
    return keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their word sequences, one stays."""
    return first_of_each_group(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials in texts are replaced by a marker."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out so that sources reach their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are laid out in training sequences of several lengths."""
    return packed_documents(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("redact_secrets", redact),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is kept in a new shared folder."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
