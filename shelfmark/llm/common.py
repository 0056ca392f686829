"""Helpers shared by the corpus operators: table access, materialised steps, word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfmark.sources.steps import written as materialised

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Rows up to which a small table (sources, suffixes, sampled ids) is broadcast.
BROADCAST_ROWS = 50_000


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_sample(df: DataFrame, rows: int, *keys: str, total: int | None = None) -> DataFrame:
    """At most rows rows of df: those whose keys have the smallest hashes.

    A threshold on the hash, set from the number of rows, leaves about twice as
    many to be put in order, so no task reads more than that however long df is.
    total saves counting df. keys should tell rows apart.
    """
    total = df.count() if total is None else total
    turn = F.xxhash64(*keys)
    if total > 2 * rows:
        df = df.where(turn < int((2 * rows / total - 0.5) * 2 ** 64))
    return df.orderBy(turn, *keys).limit(rows)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """df, marked for broadcasting only if a count shows that it has few rows.

    Pass a materialised table of narrow rows; a longer one is left to a
    shuffled join, whose hot keys adaptive execution splits.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
