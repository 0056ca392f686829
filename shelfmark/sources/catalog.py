"""Declared schemas and integrity rules of the lending tables, and typed readers.

The declared schema is the end state of the schema script: keys are 64-bit,
times of day are seconds since midnight, and ``countries.average_salary`` is a
double (it was first declared ``decimal(10,2)``, which is how feeds still
store it).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.session import ensure_checkpoint_dir

L, S, I, D, TS = T.LongType(), T.StringType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# End-state schema of each table; the first column is the table's key.
SCHEMAS: dict[str, T.StructType] = {
    "countries": _schema(("country_id", L), ("country_name", S), ("population", I),
                         ("average_salary", T.DoubleType())),
    "genders": _schema(("gender_id", L), ("gender_name", S)),
    "book_types": _schema(("book_type_id", L), ("type_name", S)),
    "libraries": _schema(("library_id", L), ("library_name", S), ("start_time", I),
                         ("end_time", I)),
    "users": _schema(("user_id", L), ("user_name", S)),
    "authors": _schema(("author_id", L), ("author_name", S), ("surname", S),
                       ("date_of_birth", D), ("country_id", L), ("gender_id", L)),
    "books": _schema(("book_id", L), ("title", S), ("publication_date", D),
                     ("book_type_id", L)),
    "authorship": _schema(("authorship_id", L), ("author_id", L), ("book_id", L),
                          ("authorship_type", S)),
    "book_instances": _schema(("instance_id", L), ("book_id", L), ("library_id", L),
                              ("instance_code", S)),
    "book_loans": _schema(("loan_id", L), ("instance_id", L), ("user_id", L),
                          ("loan_date", D), ("due_date", D), ("received_at", TS)),
    "borrow_requests": _schema(("request_id", L), ("instance_id", L), ("user_id", L),
                               ("requested_at", TS)),
    "loan_returns": _schema(("loan_id", L), ("returned_on", D)),
    "author_details": _schema(("author_id", L), ("date_of_death", D), ("professions", T.ArrayType(S))),
    "library_closures": _schema(("closure_id", L), ("library_id", L), ("closed_from", D),
                                ("closed_to", D)),
}

# Type of a column as feeds store it, where it differs from the end state.
FEED_TYPES: dict[str, dict[str, T.DataType]] = {
    "countries": {"average_salary": T.DecimalType(10, 2)},
}

# The nine catalogue tables in load order: parents before children.
CATALOGUE_ORDER = ["countries", "genders", "book_types", "libraries", "users",
                   "authors", "books", "authorship", "book_instances"]

# Columns declared NOT NULL (the key of every table is required as well).
REQUIRED: dict[str, list[str]] = {
    "countries": ["country_id", "country_name", "population", "average_salary"],
    "genders": ["gender_id", "gender_name"],
    "book_types": ["book_type_id", "type_name"],
    "libraries": ["library_id", "library_name", "start_time", "end_time"],
    "users": ["user_id", "user_name"],
    "authors": ["author_id", "author_name", "surname", "date_of_birth"],
    "books": ["book_id", "title", "publication_date"],
    "authorship": ["authorship_id"],
    "book_instances": ["instance_id", "instance_code"],
    "book_loans": ["loan_id", "loan_date", "due_date"],
}

# Declared VARCHAR(n) limits, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "countries": {"country_name": 255},
    "genders": {"gender_name": 30},
    "book_types": {"type_name": 50},
    "libraries": {"library_name": 255},
    "users": {"user_name": 255},
    "authors": {"author_name": 255, "surname": 255},
    "books": {"title": 255},
    "authorship": {"authorship_type": 20},
    "book_instances": {"instance_code": 20},
}

# Foreign keys: (child table, column, parent table); the parent is matched on its key.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("authors", "country_id", "countries"),
    ("authors", "gender_id", "genders"),
    ("books", "book_type_id", "book_types"),
    ("authorship", "author_id", "authors"),
    ("authorship", "book_id", "books"),
    ("book_instances", "book_id", "books"),
    ("book_instances", "library_id", "libraries"),
    ("book_loans", "instance_id", "book_instances"),
    ("book_loans", "user_id", "users"),
    ("borrow_requests", "instance_id", "book_instances"),
    ("borrow_requests", "user_id", "users"),
]

# Allowed values of the CHECK constraints, compared after upper-casing.
ALLOWED_GENDER_NAMES = ["MALE", "FEMALE", "NOT APPLICABLE", "NOT KNOWN"]
ALLOWED_BOOK_TYPES = ["READING MATERIAL", "ART BOOK", "SCIENCE BOOK", "BIOGRAPHY",
                      "PROFESSIONAL BOOK"]
ALLOWED_AUTHORSHIP_TYPES = ["MAIN AUTHOR", "CO-AUTHOR"]

# Genre id that the late-fee tariff treats as reading material.
READING_MATERIAL_TYPE_ID = 1


def key_of(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]


def feed_schema(table: str) -> T.StructType:
    """Schema of a table as stored by feeds (before the declared retyping)."""
    overrides = FEED_TYPES.get(table, {})
    return T.StructType([T.StructField(f.name, overrides.get(f.name, f.dataType), True)
                         for f in SCHEMAS[table].fields])


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def table_glob(root: str, table: str) -> str:
    """A glob matching exactly ``root/table.parquet``, usable as a file-stream source."""
    path = table_path(root, table)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, table: str, retype: bool = True) -> DataFrame:
    """Read ``root/table.parquet`` under its declared schema.

    The stored schema is given explicitly (no footer inference), and each column
    is cast to the end-state type, so a reader always sees the declared types.
    """
    df = spark.read.schema(feed_schema(table)).parquet(table_path(root, table))
    if not retype:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[table].fields])


@dataclass
class Tables:
    """The lending tables of one snapshot, read lazily and typed."""

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name)

    @cached_property
    def countries(self) -> DataFrame: return self.get("countries")
    @cached_property
    def genders(self) -> DataFrame: return self.get("genders")
    @cached_property
    def book_types(self) -> DataFrame: return self.get("book_types")
    @cached_property
    def libraries(self) -> DataFrame: return self.get("libraries")
    @cached_property
    def users(self) -> DataFrame: return self.get("users")
    @cached_property
    def authors(self) -> DataFrame: return self.get("authors")
    @cached_property
    def books(self) -> DataFrame: return self.get("books")
    @cached_property
    def authorship(self) -> DataFrame: return self.get("authorship")
    @cached_property
    def book_instances(self) -> DataFrame: return self.get("book_instances")
    @cached_property
    def book_loans(self) -> DataFrame: return self.get("book_loans")
    @cached_property
    def borrow_requests(self) -> DataFrame: return self.get("borrow_requests")


def load_tables(spark: SparkSession, root: str, **overrides: DataFrame) -> Tables:
    """Bundle the tables under ``root``; keyword DataFrames replace single tables.

    Jobs over the bundle may checkpoint, so the session's checkpoint folder
    is made ready here (a local one only when the session names none).
    """
    ensure_checkpoint_dir(spark)
    return Tables(spark, root, dict(overrides))


# Fixed lookup rows: genre ids and names, and gender ids and names.
BOOK_TYPE_ROWS = [(1, "Reading Material"), (2, "Art Book"), (3, "Science Book"),
                  (4, "Biography"), (5, "Professional Book")]
GENDER_ROWS = [(0, "Not Known"), (1, "Male"), (2, "Female"), (9, "Not Applicable")]


def lookup_rows(spark: SparkSession, table: str) -> DataFrame:
    """The fixed genre or gender lookup as a typed DataFrame."""
    rows = {"book_types": BOOK_TYPE_ROWS, "genders": GENDER_ROWS}[table]
    return spark.createDataFrame(rows, SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rows arranged by column name under the declared schema.

    Columns the rows lack become NULL; a column the table does not declare is
    an error, as an insert naming it would be.
    """
    declared = SCHEMAS[table]
    unknown = [c for c in df.columns if c not in declared.fieldNames()]
    if unknown:
        raise ValueError(f"{table} has no columns {unknown}")
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None))
                      .cast(f.dataType).alias(f.name) for f in declared.fields])


def append_rows(df: DataFrame, path: str, table: str) -> None:
    """Append rows to the table stored at ``path``, by column name."""
    conform(df, table).write.mode("append").parquet(path)
