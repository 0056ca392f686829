"""Layout of tables that grow batch by batch: one folder per batch, named for its id.

Streams number their batches from 0. Runs outside a stream take negative ids,
so a stream that continues such a table counts their rows as earlier.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None, after: int | None = None) -> DataFrame:
    """Rows written under ``path`` so far; empty if nothing was written yet."""
    fields = [f for f in schema.fields if f.name != BATCH] + [T.StructField(BATCH, T.LongType())]
    try:
        df = spark.read.schema(T.StructType(fields)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Spark plans no work for joins with a frame that it knows to be empty.
        return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    if after is not None:
        df = df.filter(F.col(BATCH) > after)
    return df.select(*schema.fieldNames())


def latest_batch(spark: SparkSession, path: str) -> int:
    """The largest batch id written under ``path``, from the names of its files; -1 if there is none."""
    files = read_batches(spark, path, T.StructType([T.StructField(BATCH, T.LongType())])).inputFiles()
    return max((int(re.search(rf"{BATCH}=(-?\d+)", name)[1]) for name in files), default=-1)


def require_own_batches(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse a stream with a new checkpoint on a table that a stream has filled.

    It would number its batches from 0 again and overwrite the earlier ones.
    """
    try:
        spark.read.text(os.path.join(checkpoint, "metadata"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        streamed = read_batches(spark, path, T.StructType([T.StructField(BATCH, T.LongType())]), after=-1)
        if not streamed.isEmpty():
            raise ValueError(f"{path} was filled by a stream with another checkpoint than {checkpoint}") from None


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH}={batch_id}")


def new_batch_id() -> int:
    """An id for a run outside a stream."""
    return -time.time_ns()
