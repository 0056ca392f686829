"""Publish the fifteen as-written reports from one snapshot of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.plans.reports import AS_WRITTEN
from shelfmark.sources.catalog import SCHEMAS, Tables

SUMMARY_SCHEMA = T.StructType([T.StructField("report_name", T.StringType()),
                               T.StructField("row_count", T.LongType())])


def publish_reports(t: Tables, output: str) -> DataFrame:
    """Write every as-written report to ``output/<report name>``; returns their row counts.

    All reports share one :class:`Tables` bundle, whose DataFrames list their
    files once, so they read one snapshot. A rerun overwrites each folder.
    Row counts are read back from the written files.
    """
    for table in SCHEMAS:
        getattr(t, table, None)     # lists the files of every table before the first report runs
    counts = []
    for name, report in AS_WRITTEN.items():
        path = os.path.join(output, name)
        report(t).write.mode("overwrite").parquet(path)
        n = t.spark.read.parquet(path).agg(F.count(F.lit(1))).first()[0]
        counts.append((name, n))
    return t.spark.createDataFrame(counts, SUMMARY_SCHEMA)
