"""Build small lending tables by hand for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfmark.sources.catalog import SCHEMAS, Tables


def tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    """A Tables bundle where each named table holds the given rows and the others are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in SCHEMAS.items()}
    return Tables(spark, "", frames)
