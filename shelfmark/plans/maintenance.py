"""Catalogue loading and schema changes, as rewrite jobs.

Parquet tables cannot enforce constraints or change a column in place, so:

* :func:`load_catalogue` validates the nine catalogue tables against the
  declared rules, parents before children, writes the accepted rows as typed
  tables and quarantines the rest with the first rule each row broke;
* :func:`append_catalogue` adds rows to a catalogue in use under the same rules;
* :func:`retype_columns`, :func:`drop_columns` and :func:`add_columns`
  rewrite a table under a changed schema into a new location, refusing the
  changes the schema script's statements would refuse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.lending import trimmed_length
from shelfmark.operators.ordering import ROW_ID, with_row_ids
from shelfmark.session import ensure_checkpoint_dir
from shelfmark.sources.catalog import (ALLOWED_AUTHORSHIP_TYPES, ALLOWED_BOOK_TYPES,
                                       ALLOWED_GENDER_NAMES, CATALOGUE_ORDER, FOREIGN_KEYS,
                                       MAX_LENGTH, REQUIRED, SCHEMAS, append_rows, key_of, read_table)

ALLOWED_VALUES = {
    ("genders", "gender_name"): ALLOWED_GENDER_NAMES,
    ("book_types", "type_name"): ALLOWED_BOOK_TYPES,
    ("authorship", "authorship_type"): ALLOWED_AUTHORSHIP_TYPES,
}

SUMMARY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("rows_read", T.LongType()),
                               T.StructField("rows_accepted", T.LongType()),
                               T.StructField("rows_rejected", T.LongType())])


def row_rule_failure(table: str) -> F.Column:
    """The first rule a row breaks on its own (required, length, allowed value), or NULL."""
    checks: list[tuple[F.Column, str]] = []
    for c in REQUIRED.get(table, []):
        checks.append((F.col(c).isNull(), f"missing_value:{c}"))
    for c, n in MAX_LENGTH.get(table, {}).items():
        checks.append((trimmed_length(c) > n, f"overlong_text:{c}"))
    for (tab, c), allowed in ALLOWED_VALUES.items():
        if tab == table:
            checks.append((F.col(c).isNotNull() & ~F.upper(c).isin(allowed), f"invalid_value:{c}"))
    expr = None
    for cond, label in checks:
        expr = (F.when(cond, F.lit(label)) if expr is None
                else expr.when(cond, F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def validate_table(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``table`` with ``failed_rule``: NULL for accepted rows.

    Rows breaking a rule on their own fail first; of the rest, rows sharing a
    key keep one (the first by row id); a kept row whose non-NULL foreign key
    names no accepted parent fails last.
    """
    key = key_of(table)
    rows = with_row_ids(df).withColumn("failed_rule", row_rule_failure(table))
    passing = rows.filter(F.col("failed_rule").isNull())
    keeper = passing.groupBy(key).agg(F.min(ROW_ID).alias("_keep"))
    rows = (rows.join(keeper, key, "left")
            .withColumn("failed_rule", F.coalesce(
                "failed_rule",
                F.when(F.col(ROW_ID) != F.col("_keep"), F.lit("duplicate_key"))))
            .drop("_keep"))
    for child, col, parent in FOREIGN_KEYS:
        if child != table or parent not in parents:
            continue
        known = parents[parent].select(F.col(key_of(parent)).alias(col), F.lit(True).alias("_hit"))
        rows = (rows.join(known, col, "left")
                .withColumn("failed_rule", F.coalesce(
                    "failed_rule",
                    F.when(F.col(col).isNotNull() & F.col("_hit").isNull(),
                           F.lit(f"orphan_reference:{col}"))))
                .drop("_hit"))
    return rows.drop(ROW_ID)


def load_catalogue(spark: SparkSession, root: str, output: str, quarantine: str) -> DataFrame:
    """Validate and load the catalogue tables; returns read/accepted/rejected per table.

    Each table is written under ``output/<table>`` with its declared schema,
    and rejects under ``quarantine/<table>`` with their first failed rule.
    Children are checked against the accepted rows of their parents, read
    back from the written tables.
    """
    ensure_checkpoint_dir(spark)
    accepted_tables: dict[str, DataFrame] = {}
    summary = []
    for table in CATALOGUE_ORDER:
        cols = SCHEMAS[table].fieldNames()
        judged = validate_table(read_table(spark, root, table), table, accepted_tables)
        judged = judged.checkpoint(eager=True)
        out_path = os.path.join(output, table)
        judged.filter(F.col("failed_rule").isNull()).select(*cols) \
            .write.mode("overwrite").parquet(out_path)
        judged.filter(F.col("failed_rule").isNotNull()) \
            .select(F.lit(table).alias("table_name"), *cols, "failed_rule") \
            .write.mode("overwrite").parquet(os.path.join(quarantine, table))
        accepted_tables[table] = spark.read.schema(SCHEMAS[table]).parquet(out_path)
        counts = judged.agg(F.count(F.lit(1)).alias("read"),
                            F.count(F.when(F.col("failed_rule").isNull(), 1)).alias("ok")).first()
        summary.append((table, counts["read"], counts["ok"], counts["read"] - counts["ok"]))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


# --------------------------------------------------------------------------
# Catalogue tables that additions can name, parents before children.
GROWING_TABLES = ["authors", "books", "authorship", "book_instances"]


def _known_keys(existing: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The keys of ``wanted`` that ``existing`` holds too, once each, as column ``name``.

    A table in use is far larger than what is added to it, so it is reduced to
    the keys asked for before anything else is joined.
    """
    keys = existing.select(F.col(existing.columns[0]).alias(name))
    return keys.join(wanted.select(name).distinct(), name, "left_semi").distinct()


def judge_additions(rows: DataFrame, table: str, parents: dict[str, DataFrame], existing: DataFrame) -> DataFrame:
    """Additions to ``table`` with ``reason``, the kind of the first rule each breaks, or NULL.

    A key belongs to the table's own row or else to the addition with the
    smallest ``addition_id``, whether or not that one is accepted.
    """
    key = key_of(table)
    own_rule = F.regexp_replace(F.split_part(row_rule_failure(table), F.lit(":"), F.lit(1)),
                                "^invalid_value$", "invalid_role")
    first = rows.groupBy(key).agg(F.min("addition_id").alias("_first"))
    taken = _known_keys(existing, rows, key).withColumn("_taken", F.lit(True))
    judged = (rows.withColumn("reason", own_rule).join(first, key, "left").join(taken, key, "left")
              .withColumn("reason", F.coalesce("reason", F.when(
                  F.col("_taken") | (F.col("addition_id") > F.col("_first")), F.lit("duplicate_key"))))
              .drop("_first", "_taken"))
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            known = _known_keys(parents[parent], rows, column).withColumn("_known", F.lit(True))
            judged = (judged.join(known, column, "left")
                      .withColumn("reason", F.coalesce("reason", F.when(
                          F.col(column).isNotNull() & F.col("_known").isNull(), F.lit("unknown_reference"))))
                      .drop("_known"))
    return judged.select("addition_id", *SCHEMAS[table].fieldNames(), "reason")


def append_catalogue(spark: SparkSession, additions: DataFrame, catalogue: str, quarantine: str) -> DataFrame:
    """Add rows to the tables under ``catalogue``, which :func:`load_catalogue` wrote.

    Each addition names its table in ``table_name`` and fills that table's
    columns. Accepted rows are appended, so that later tables can refer to
    them; the others go to ``quarantine/<table>`` with their reason. Returns
    one decision per addition.
    """
    ensure_checkpoint_dir(spark)
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(os.path.join(catalogue, name))
              for name in CATALOGUE_ORDER}
    strays = (additions.filter(~F.col("table_name").isin(GROWING_TABLES) | F.col("table_name").isNull())
              .withColumn("reason", F.lit("unknown_table")))
    strays.write.mode("append").parquet(os.path.join(quarantine, "unknown"))
    decisions = strays.select("addition_id", "table_name", "reason")
    for table in GROWING_TABLES:
        columns = SCHEMAS[table].fieldNames()
        rows = additions.filter(F.col("table_name") == table).select("addition_id", *columns)
        judged = judge_additions(rows, table, tables, tables[table]).checkpoint(eager=True)
        accepted = judged.filter(F.col("reason").isNull()).select(*columns)
        append_rows(accepted, os.path.join(catalogue, table), table)
        (judged.filter(F.col("reason").isNotNull()).withColumn("table_name", F.lit(table))
         .write.mode("append").parquet(os.path.join(quarantine, table)))
        tables[table] = tables[table].unionByName(accepted)
        decisions = decisions.unionByName(judged.select("addition_id", F.lit(table).alias("table_name"), "reason"))
    return decisions.select("addition_id", "table_name", F.col("reason").isNull().alias("accepted"), "reason")


# --------------------------------------------------------------------------
def retype_columns(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast columns to new types; an unknown column is an error."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"cannot retype unknown columns {missing}")
    return df.select([F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                      for c in df.columns])


def drop_columns(df: DataFrame, names: list[str], if_exists: bool = False) -> DataFrame:
    """Drop columns; an unknown name is an error unless ``if_exists``."""
    missing = [c for c in names if c not in df.columns]
    if missing and not if_exists:
        raise ValueError(f"cannot drop unknown columns {missing}")
    return df.drop(*[c for c in names if c in df.columns])


def add_columns(df: DataFrame, columns: dict[str, tuple[T.DataType, F.Column | None]],
                if_absent: bool = False) -> DataFrame:
    """Add columns with a type and a fill (NULL by default); a present name is an error
    unless ``if_absent``, which then keeps the present column."""
    present = [c for c in columns if c in df.columns]
    if present and not if_absent:
        raise ValueError(f"columns already exist: {present}")
    new = {c: (fill if fill is not None else F.lit(None)).cast(dtype)
           for c, (dtype, fill) in columns.items() if c not in df.columns}
    return df.withColumns(new) if new else df


def retype_country_salary(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Rewrite countries with ``average_salary`` changed from decimal(10,2) to double."""
    countries = read_table(spark, root, "countries", retype=False)
    retype_columns(countries, {"average_salary": T.DoubleType()}) \
        .write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def evolve_authors_columns(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Bring authors to its declared shape: drop the legacy single ``name`` column and
    add ``author_name`` and ``surname``, then rewrite the table.

    The steps are idempotent, so a table already in the declared shape is
    rewritten unchanged; a legacy ``name`` is split into the two new columns.
    Columns that are not declared stay, after the others.
    """
    authors = spark.read.parquet(os.path.join(root, "authors.parquet"))
    if "name" in authors.columns:
        parts = F.split(F.trim("name"), " ", 2)
        authors = add_columns(authors, {"author_name": (T.StringType(), parts[0]),
                                        "surname": (T.StringType(), parts[1])}, if_absent=True)
    authors = drop_columns(authors, ["name"], if_exists=True)
    authors = add_columns(authors, {"author_name": (T.StringType(), None),
                                    "surname": (T.StringType(), None)}, if_absent=True)
    declared = SCHEMAS["authors"]
    others = [c for c in authors.columns if c not in declared.fieldNames()]
    authors.select([F.col(f.name).cast(f.dataType) for f in declared.fields] + others) \
        .write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)

