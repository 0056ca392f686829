"""Catalogue load, schema rewrites and report publishing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from builders import tables
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.plans import maintenance, publishing, quality, reports
from shelfmark.sources.catalog import CATALOGUE_ORDER, SCHEMAS, feed_schema, load_tables


def test_load_catalogue_accounts_for_every_row(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    out, bad = os.path.join(scratch, "tables"), os.path.join(scratch, "quarantine")
    summary = {r["table_name"]: r for r in maintenance.load_catalogue(spark, root, out, bad)
               .collect()}
    t = load_tables(spark, root)
    for name, row in summary.items():
        assert row["rows_read"] == t.get(name).count()
        assert row["rows_read"] == row["rows_accepted"] + row["rows_rejected"]
        assert spark.read.parquet(os.path.join(out, name)).count() == row["rows_accepted"]
    assert dict(spark.read.parquet(os.path.join(out, "countries")).dtypes)["average_salary"] == \
        "double"
    genders = spark.read.parquet(os.path.join(bad, "genders")).collect()
    assert [r["failed_rule"] for r in genders] == ["invalid_value:gender_name"]
    accepted_books = {r[0] for r in spark.read.parquet(os.path.join(out, "books"))
                      .select("book_id").collect()}
    copies = spark.read.parquet(os.path.join(out, "book_instances")).collect()
    assert all(c["book_id"] is None or c["book_id"] in accepted_books for c in copies)


def test_additions_join_a_catalogue_in_use(spark, scratch):
    day = dt.date(1970, 1, 1)
    t = tables(spark, books=[(1, "Atlas", day, None)])
    catalogue, bad = os.path.join(scratch, "tables"), os.path.join(scratch, "quarantine")
    for name in CATALOGUE_ORDER:
        t.get(name).write.parquet(os.path.join(catalogue, name))
    additions = spark.createDataFrame([
        (1, "books", 2, "Karta", None, None, None), (2, "books", 1, "Atlas", None, None, None),
        (3, "books", 3, None, None, None, None), (4, "book_instances", 2, None, 10, "A", None),
        (5, "book_instances", 3, None, 11, "B", None), (6, "book_instances", 1, None, 10, "C", None),
        (7, "authorship", 1, None, None, None, "Editor"), (8, "shelves", None, None, None, None, None)],
        "addition_id long, table_name string, book_id long, title string, instance_id long, instance_code string, "
        "authorship_type string")
    others = {"author_id": F.lit(5).cast("long"), "authorship_id": F.lit(5).cast("long"),
              "publication_date": F.lit(day)}
    others |= {f.name: F.lit(None).cast(f.dataType) for name in maintenance.GROWING_TABLES
               for f in SCHEMAS[name].fields if f.name not in [*additions.columns, *others]}
    decisions = maintenance.append_catalogue(spark, additions.withColumns(others), catalogue, bad)
    assert {r.addition_id: r.reason for r in decisions.collect()} == {
        1: None, 2: "duplicate_key", 3: "missing_value", 4: None, 5: "unknown_reference", 6: "duplicate_key",
        7: "invalid_role", 8: "unknown_table"}
    stored = lambda name: sorted(r[0] for r in spark.read.parquet(os.path.join(catalogue, name)).collect())
    assert (stored("books"), stored("book_instances")) == ([1, 2], [10])
    assert spark.read.parquet(os.path.join(bad, "book_instances")).count() == 2


def test_retype_keeps_values(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = maintenance.retype_country_salary(spark, root, os.path.join(scratch, "c"))
    assert dict(out.dtypes)["average_salary"] == "double"
    before = {r["country_id"]: float(r["average_salary"]) for r in
              spark.read.parquet(os.path.join(root, "countries.parquet")).collect()}
    assert {r["country_id"]: r["average_salary"] for r in out.collect()} == before


def test_column_changes_refuse_what_the_schema_refuses(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    with pytest.raises(ValueError):
        maintenance.drop_columns(df, ["missing"])
    with pytest.raises(ValueError):
        maintenance.add_columns(df, {"name": (T.StringType(), None)})
    added = maintenance.add_columns(df, {"surname": (T.StringType(), None)})
    assert added.columns == ["id", "name", "surname"]


def test_evolve_splits_a_legacy_name(spark, scratch):
    legacy = os.path.join(scratch, "legacy")
    spark.createDataFrame([(1, "Ana Horvat", None, None, None)],
                          "author_id long, name string, date_of_birth date, country_id long, "
                          "gender_id long").write.parquet(os.path.join(legacy, "authors.parquet"))
    out = maintenance.evolve_authors_columns(spark, legacy, os.path.join(scratch, "evolved"))
    row = out.first()
    assert (row["author_name"], row["surname"]) == ("Ana", "Horvat")
    assert out.columns == ["author_id", "author_name", "surname", "date_of_birth", "country_id",
                           "gender_id"]


def test_publish_writes_every_report(spark, data_dir, scratch):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    counts = {r["report_name"]: r["row_count"] for r in
              publishing.publish_reports(t, os.path.join(scratch, "reports")).collect()}
    assert set(counts) == set(reports.AS_WRITTEN)
    assert counts["author_profiles"] == reports.author_profiles(t).count()
    assert quality.data_quality_summary(t).count() > 0


def test_load_catalogue_rule_order_on_hand_made_rows(spark, scratch):
    root = os.path.join(scratch, "in")
    frames = {
        "countries": [(1, "X", 1, 1.0)], "genders": [(1, "Male")],
        "book_types": [(1, "Reading Material"), (2, "Comics")],
        "libraries": [(1, "L", 0, 1)], "users": [(1, "Ana"), (1, "Ana again"), (2, None)],
        "authors": [(1, "Ana", "Horvat", None, 1, 1)],
        "books": [(1, "T", None, 1), (2, "U", None, 2)],
        "authorship": [(1, 1, 1, "Main author"), (2, 1, 2, "Editor")],
        "book_instances": [(1, 1, 1, "C1"), (2, 2, 1, "C2"), (3, 1, 1, None)],
    }
    for name, rows in frames.items():
        schema = feed_schema(name)
        rows = [tuple(Decimal(str(v)) if isinstance(v, float) else v for v in r) for r in rows]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    summary = {r["table_name"]: (r["rows_accepted"], r["rows_rejected"])
               for r in maintenance.load_catalogue(spark, root, out, bad).collect()}
    assert summary["users"] == (1, 2)
    assert summary["book_types"] == (1, 1)
    rules = {r["user_id"]: r["failed_rule"] for r in
             spark.read.parquet(os.path.join(bad, "users")).collect() if r["user_id"] == 2}
    assert rules == {2: "missing_value:user_name"}
    # Books lack a publication date, so they all fail; their copies then name no accepted book.
    assert summary["books"] == (0, 2)
    copies = {r["instance_id"]: r["failed_rule"] for r in
              spark.read.parquet(os.path.join(bad, "book_instances")).collect()}
    assert copies == {1: "orphan_reference:book_id", 2: "orphan_reference:book_id",
                      3: "missing_value:instance_code"}
