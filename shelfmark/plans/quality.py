"""Integrity rules of the lending schema, run as data-quality jobs.

Parquet tables cannot enforce NOT NULL, VARCHAR(n), CHECK, PRIMARY KEY or
FOREIGN KEY, and the two loan-table triggers are not there either; each rule
here finds the offending rows instead. Every check is one pass over its
table (several columns at once) or one anti/semi join, so each runs as a
single scan plus, at most, one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.lending import trimmed_length
from shelfmark.operators.ordering import kth_key_per_group, with_arrival_key, with_row_ids
from shelfmark.sources.catalog import (ALLOWED_AUTHORSHIP_TYPES, ALLOWED_BOOK_TYPES,
                                       ALLOWED_GENDER_NAMES, FOREIGN_KEYS, MAX_LENGTH,
                                       REQUIRED, Tables, key_of)

LOAN_COLUMNS = ["loan_id", "instance_id", "user_id", "loan_date", "due_date", "received_at"]
LOAN_LIMIT = 3
# Keys of the referenced tables that are too large to be sent to every task.
GROWING_KEYS = {"user_id", "author_id", "book_id", "instance_id"}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flagged_columns(df: DataFrame, table: str, flags: dict[str, F.Column],
                     extra: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per (row, column) whose flag is true, from a single pass over ``df``."""
    key = key_of(table)
    entries = [F.when(cond, F.struct(F.lit(name).alias("column_name"),
                                     *[(v(name) if callable(v) else v).alias(k)
                                       for k, v in (extra or {}).items()]))
               for name, cond in flags.items()]
    found = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                      F.explode(found).alias("hit"))
            .select("table_name", "row_key", "hit.*"))


# --------------------------------------------------------------------------
def missing_required_values(t: Tables) -> DataFrame:
    """(table_name, row_key, column_name) for each required column holding NULL."""
    frames = []
    for table, cols in REQUIRED.items():
        df = t.get(table)
        flags = {c: F.col(c).isNull() for c in cols}
        frames.append(_flagged_columns(df.filter(reduce(lambda a, b: a | b, flags.values())),
                                       table, flags))
    return _union_all(frames)


MISSING_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {key_of(table)} AS row_key, '{c}' AS column_name "
    f"FROM {table} WHERE {c} IS NULL"
    for table, cols in REQUIRED.items() for c in cols)


# --------------------------------------------------------------------------
def overlong_text_values(t: Tables) -> DataFrame:
    """Texts longer than their VARCHAR(n) in characters, trailing spaces aside."""
    frames = []
    for table, limits in MAX_LENGTH.items():
        df = t.get(table)
        lengths = {c: trimmed_length(c) for c in limits}
        flags = {c: lengths[c] > n for c, n in limits.items()}
        hits = _flagged_columns(df.filter(reduce(lambda a, b: a | b, flags.values())),
                                table, flags, {"length": lambda c: lengths[c].cast("int")})
        frames.append(hits)
    return _union_all(frames)


OVERLONG_TEXT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {key_of(table)} AS row_key, '{c}' AS column_name, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length "
    f"FROM {table} WHERE length(rtrim({c}, ' ')) > {n}"
    for table, limits in MAX_LENGTH.items() for c, n in limits.items())


# --------------------------------------------------------------------------
def duplicate_loan_ids(t: Tables) -> DataFrame:
    """Loan rows whose loan id an earlier-arriving row already took.

    Ids seen more than once are found with a hash count (pre-aggregated
    map-side); only their rows get the arrival key, whose minimum per id is
    the row that keeps the id.
    """
    loans = with_row_ids(t.book_loans)
    repeated_ids = (loans.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1).select("loan_id"))
    # Row ids come from the scan, so both uses of ``rows`` see the same ids.
    rows = with_arrival_key(loans.join(repeated_ids, "loan_id", "left_semi"))
    first = rows.groupBy("loan_id").agg(F.min("arrival").alias("first"))
    return (rows.join(first, "loan_id")
            .filter(F.col("arrival") > F.col("first"))
            .select(*LOAN_COLUMNS))


DUPLICATE_LOAN_IDS_SQL = """
SELECT loan_id, instance_id, user_id, loan_date, due_date, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY received_at, loan_id,
         instance_id NULLS FIRST, user_id NULLS FIRST, loan_date NULLS FIRST,
         due_date NULLS FIRST) AS rn
  FROM book_loans) WHERE rn > 1
"""


# --------------------------------------------------------------------------
def orphans(child: DataFrame, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` names no ``parent`` row; NULL passes.

    Tables that grow with the library are hashed by key and the child's rows pass
    by them unsorted, so a key that many rows name takes no more memory than others.
    """
    keys = parent.select(F.col(parent_key).alias(col))
    if parent_key in GROWING_KEYS:
        keys = keys.hint("shuffle_hash")
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def later_key_repeats(df: DataFrame, key: str, order: F.Column) -> DataFrame:
    """Rows whose ``key`` an earlier row (by the orderable ``order``) already holds.

    The first row per key is a ``min`` over ``order`` computed only for keys
    seen twice, so a hot key is pre-aggregated map-side.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(key))
    rows = df.join(repeated, key, "left_semi").withColumn("_order", order)
    first = rows.groupBy(key).agg(F.min("_order").alias("_first"))
    return rows.join(first, key).filter(F.col("_order") > F.col("_first")).drop("_order", "_first")


def orphan_references(t: Tables) -> DataFrame:
    """Non-NULL foreign keys naming no parent row, across all declared references."""
    frames = []
    for child, col, parent in FOREIGN_KEYS:
        frames.append(
            orphans(t.get(child), col, t.get(parent), key_of(parent))
            .select(F.lit(child).alias("table_name"), F.col(key_of(child)).alias("row_key"),
                    F.lit(col).alias("column_name"), F.col(col).alias("missing_id")))
    return _union_all(frames)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, c.{key_of(child)} AS row_key, '{col}' AS column_name, "
    f"c.{col} AS missing_id FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key_of(parent)} = c.{col})"
    for child, col, parent in FOREIGN_KEYS)


# --------------------------------------------------------------------------
def invalid_gender_names(t: Tables) -> DataFrame:
    return (t.genders.filter(~F.upper("gender_name").isin(ALLOWED_GENDER_NAMES))
            .select("gender_id", "gender_name"))


def invalid_book_types(t: Tables) -> DataFrame:
    return (t.book_types.filter(~F.upper("type_name").isin(ALLOWED_BOOK_TYPES))
            .select("book_type_id", "type_name"))


def invalid_authorship_roles(t: Tables) -> DataFrame:
    return (t.authorship.filter(~F.upper("authorship_type").isin(ALLOWED_AUTHORSHIP_TYPES))
            .select("authorship_id", "author_id", "book_id", "authorship_type"))


def _in_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


INVALID_GENDER_NAMES_SQL = (f"SELECT gender_id, gender_name FROM genders "
                            f"WHERE upper(gender_name) NOT IN ({_in_list(ALLOWED_GENDER_NAMES)})")
INVALID_BOOK_TYPES_SQL = (f"SELECT book_type_id, type_name FROM book_types "
                          f"WHERE upper(type_name) NOT IN ({_in_list(ALLOWED_BOOK_TYPES)})")
INVALID_AUTHORSHIP_ROLES_SQL = (
    f"SELECT authorship_id, author_id, book_id, authorship_type FROM authorship "
    f"WHERE upper(authorship_type) NOT IN ({_in_list(ALLOWED_AUTHORSHIP_TYPES)})")


# --------------------------------------------------------------------------
def loan_date_violations(t: Tables) -> DataFrame:
    """Loan rows due before they were lent; equal dates and NULL dates pass."""
    return t.book_loans.filter(F.col("due_date") < F.col("loan_date")).select(*LOAN_COLUMNS)


LOAN_DATE_VIOLATIONS_SQL = """
SELECT loan_id, instance_id, user_id, loan_date, due_date, received_at
FROM book_loans WHERE due_date < loan_date
"""


def loan_limit_violations(t: Tables, limit: int = LOAN_LIMIT) -> DataFrame:
    """Loan rows arriving after their member already had ``limit`` rows, however old.

    Each member's ``limit``-th row in arrival order is found with a partial
    window group limit, so the shared account costs ``limit`` rows per task;
    every later row of that member is a violation.
    """
    loans = with_arrival_key(t.book_loans)
    members = loans.filter(F.col("user_id").isNotNull())
    cutoff = kth_key_per_group(members, "user_id", "arrival", limit)
    return (members.join(cutoff, "user_id")
            .filter(F.col("arrival") > F.col("cutoff"))
            .select(*LOAN_COLUMNS, F.lit("loan_limit").alias("violation")))


LOAN_LIMIT_VIOLATIONS_SQL = """
SELECT loan_id, instance_id, user_id, loan_date, due_date, received_at,
       'loan_limit' AS violation FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, loan_id,
         instance_id NULLS FIRST, user_id NULLS FIRST, loan_date NULLS FIRST,
         due_date NULLS FIRST) AS rn
  FROM book_loans WHERE user_id IS NOT NULL) WHERE rn > 3
"""


# --------------------------------------------------------------------------
def _row_rules(table: str) -> dict[str, list[F.Column]]:
    """Rules that a row of ``table`` breaks by itself; one can be broken several times."""
    rules = {"missing_value": [F.col(c).isNull() for c in REQUIRED.get(table, [])],
             "overlong_text": [trimmed_length(c) > n for c, n in MAX_LENGTH.get(table, {}).items()]}
    if table == "genders":
        rules["invalid_gender"] = [~F.upper("gender_name").isin(ALLOWED_GENDER_NAMES)]
    if table == "book_types":
        rules["invalid_book_type"] = [~F.upper("type_name").isin(ALLOWED_BOOK_TYPES)]
    if table == "authorship":
        rules["invalid_role"] = [~F.upper("authorship_type").isin(ALLOWED_AUTHORSHIP_TYPES)]
    if table == "book_loans":
        rules["due_before_loan"] = [F.col("due_date") < F.col("loan_date")]
    return {rule: broken for rule, broken in rules.items() if broken}


def data_quality_summary(t: Tables) -> DataFrame:
    """Findings per (table, rule) over every integrity check, as one scorecard.

    Only counts are needed, so no finding is listed. One pass over a table counts
    all rules that look at single rows. The others follow from how many rows hold
    each key: repeats of a loan id, loans beyond a member's limit, and references
    to missing rows. So ``book_loans`` is read once, and once for each of three keys.
    """
    def found(df: DataFrame, table: str, rule: str, violations: F.Column) -> DataFrame:
        return df.agg(F.coalesce(violations, F.lit(0)).cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")

    def holders(table: str, key: str) -> DataFrame:
        return t.get(table).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("held"))

    parts = []
    for table in sorted({*REQUIRED, *MAX_LENGTH, "genders", "book_types", "authorship", "book_loans"}):
        rules = _row_rules(table)
        times = [sum((F.count(F.when(broken, 1)) for broken in cases), F.lit(0)).cast("long").alias(rule)
                 for rule, cases in rules.items()]
        scores = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
                                     for rule in rules])).alias("score")
        parts.append(t.get(table).agg(*times).select(F.lit(table).alias("table_name"), scores)
                     .select("table_name", "score.*"))
    for child, col, parent in FOREIGN_KEYS:
        missing = orphans(holders(child, col), col, t.get(parent), key_of(parent))
        parts.append(found(missing, child, "orphan_reference", F.sum("held")))
    parts.append(found(holders("book_loans", "loan_id"), "book_loans", "duplicate_id", F.sum(F.col("held") - 1)))
    parts.append(found(holders("book_loans", "user_id"), "book_loans", "loan_limit",
                       F.sum(F.greatest(F.col("held") - LOAN_LIMIT, F.lit(0)))))
    return (_union_all(parts).groupBy("table_name", "rule").agg(F.sum("violations").alias("violations"))
            .filter(F.col("violations") > 0))


DATA_QUALITY_SUMMARY_SQL = f"""
WITH findings AS (
  SELECT table_name, 'missing_value' AS rule FROM ({MISSING_REQUIRED_VALUES_SQL})
  UNION ALL SELECT table_name, 'overlong_text' FROM ({OVERLONG_TEXT_VALUES_SQL})
  UNION ALL SELECT table_name, 'orphan_reference' FROM ({ORPHAN_REFERENCES_SQL})
  UNION ALL SELECT 'book_loans', 'duplicate_id' FROM ({DUPLICATE_LOAN_IDS_SQL})
  UNION ALL SELECT 'genders', 'invalid_gender' FROM ({INVALID_GENDER_NAMES_SQL})
  UNION ALL SELECT 'book_types', 'invalid_book_type' FROM ({INVALID_BOOK_TYPES_SQL})
  UNION ALL SELECT 'authorship', 'invalid_role' FROM ({INVALID_AUTHORSHIP_ROLES_SQL})
  UNION ALL SELECT 'book_loans', 'due_before_loan' FROM ({LOAN_DATE_VIOLATIONS_SQL})
  UNION ALL SELECT 'book_loans', 'loan_limit' FROM ({LOAN_LIMIT_VIOLATIONS_SQL}))
SELECT table_name, rule, COUNT(*) AS violations FROM findings GROUP BY table_name, rule
"""

QUALITY_FUNCS = {
    "missing_required_values": missing_required_values,
    "overlong_text_values": overlong_text_values,
    "duplicate_loan_ids": duplicate_loan_ids,
    "orphan_references": orphan_references,
    "invalid_gender_names": invalid_gender_names,
    "invalid_book_types": invalid_book_types,
    "invalid_authorship_roles": invalid_authorship_roles,
    "loan_date_violations": loan_date_violations,
    "loan_limit_violations": loan_limit_violations,
    "data_quality_summary": data_quality_summary,
}

QUALITY_SQLS = {
    "missing_required_values": MISSING_REQUIRED_VALUES_SQL,
    "overlong_text_values": OVERLONG_TEXT_VALUES_SQL,
    "duplicate_loan_ids": DUPLICATE_LOAN_IDS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "invalid_gender_names": INVALID_GENDER_NAMES_SQL,
    "invalid_book_types": INVALID_BOOK_TYPES_SQL,
    "invalid_authorship_roles": INVALID_AUTHORSHIP_ROLES_SQL,
    "loan_date_violations": LOAN_DATE_VIOLATIONS_SQL,
    "loan_limit_violations": LOAN_LIMIT_VIOLATIONS_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
}
