"""Arrival order of the loan feed, and per-group cut-offs in that order.

The loan feed is judged row by row in arrival order: ``received_at``, then
``loan_id, instance_id, user_id, loan_date, due_date`` with NULLs first.
Identical rows are interchangeable, so a row id breaks the remaining ties.

Ordering is expressed as one struct column whose fields are never NULL (each
nullable column becomes a presence flag plus a filled value), so the struct
compares with plain ``<``/``>`` and works with ``min``/``max`` aggregates,
which Spark pre-aggregates map-side: a hot loan id or member never has to
travel to one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LOAN_ARRIVAL_COLUMNS = ["received_at", "loan_id", "instance_id", "user_id", "loan_date",
                        "due_date"]

ROW_ID = "row_id"

_FILL = {"date": "1970-01-01", "timestamp": "1970-01-01 00:00:00"}


def nulls_first_key(df: DataFrame, columns: list[str], tie_breaker: str | None = ROW_ID) -> Column:
    """A struct that orders rows by ``columns`` ascending with NULLs first."""
    types = dict(df.dtypes)
    fields = []
    for i, name in enumerate(columns):
        c = F.col(name)
        dtype = types[name]
        if dtype == "date":
            fill = F.to_date(F.lit(_FILL["date"]))
        elif dtype == "timestamp":
            fill = F.to_timestamp(F.lit(_FILL["timestamp"]))
        elif dtype == "string":
            fill = F.lit("")
        else:
            fill = F.lit(0).cast(dtype)
        fields.append(c.isNotNull().alias(f"p{i}"))
        fields.append(F.coalesce(c, fill).alias(f"v{i}"))
    if tie_breaker is not None:
        fields.append(F.col(tie_breaker).alias("tie"))
    return F.struct(*fields)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Attach a unique 64-bit row id.

    The id comes from the partition index and the row's place in the scan, so
    re-running a lost task over the same files gives the same ids. It only
    breaks ties between otherwise identical rows.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def with_arrival_key(loans: DataFrame, name: str = "arrival") -> DataFrame:
    """Loan rows with a row id and their arrival-order key."""
    with_ids = loans if ROW_ID in loans.columns else with_row_ids(loans)
    return with_ids.withColumn(name, nulls_first_key(with_ids, LOAN_ARRIVAL_COLUMNS))


def kth_key_per_group(df: DataFrame, group_col: str | list[str], key_col: str, k: int,
                      name: str = "cutoff") -> DataFrame:
    """(group, k-th smallest key) for groups with at least k rows.

    ``row_number() == k`` lets Spark keep only the first k rows of each group
    in every task before the shuffle (a partial window group limit), so a
    group holding a third of the table still sends k rows per task.
    """
    groups = [group_col] if isinstance(group_col, str) else list(group_col)
    w = Window.partitionBy(*groups).orderBy(F.col(key_col))
    return (df.select(*groups, key_col)
            .withColumn("_place", F.row_number().over(w))
            .filter(F.col("_place") == k)
            .select(*groups, F.col(key_col).alias(name)))
