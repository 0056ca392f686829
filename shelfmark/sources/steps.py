"""Intermediate results, written as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame) -> DataFrame:
    """df, written once and read back: later steps read only the columns they need.

    It fixes generated row ids, survives the loss of executors, and tells Spark
    how large the table really is, so that small ones are broadcast. The shuffle
    files behind df, which nothing reads again, are removed once it is written.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "step")
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
