"""Typed reads, lookups, appends by column name and key assignment."""

from __future__ import annotations

import os

import pytest
from shelfmark.sources.catalog import (SCHEMAS, append_rows, conform, lookup_rows, read_table)


def test_typed_read_uses_declared_types(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), "countries")
    assert df.schema == SCHEMAS["countries"]
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "countries", retype=False)
    assert dict(raw.dtypes)["average_salary"] == "decimal(10,2)"


def test_lookups(spark):
    assert [r["type_name"] for r in lookup_rows(spark, "book_types").orderBy("book_type_id")
            .collect()][:2] == ["Reading Material", "Art Book"]
    assert lookup_rows(spark, "genders").count() == 4


def test_append_by_column_name(spark, scratch):
    path = os.path.join(scratch, "books")
    append_rows(spark.createDataFrame([("A", 1)], "title string, book_id long"), path, "books")
    append_rows(spark.createDataFrame([(2, "B", 3)], "book_id long, title string, "
                                      "book_type_id long"), path, "books")
    rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "A", None, None), (2, "B", None, 3)]
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "colour long"), "books")
