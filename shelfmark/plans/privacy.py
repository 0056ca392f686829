"""Forget who borrowed what, once a loan is long over."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.lending import as_date, utc_date
from shelfmark.plans.reports import DEFAULT_AS_OF
from shelfmark.sources.catalog import Tables

KEEP_DAYS = 90   # days for which a returned loan or a request keeps its member

ANONYMOUS_LOANS_SQL = """
SELECT loan_id, instance_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM loan_returns r WHERE r.loan_id = bl.loan_id
                             AND r.returned_on BETWEEN bl.loan_date AND DATE '2023-12-15' - 90) THEN user_id END AS user_id,
       loan_date, due_date, received_at
FROM book_loans bl
"""

ANONYMOUS_REQUESTS_SQL = """
SELECT request_id, instance_id,
       CASE WHEN CAST(requested_at AS DATE) > DATE '2023-12-15' - 90 THEN user_id END AS user_id, requested_at
FROM borrow_requests
"""


def anonymous_loans(t: Tables, as_of=DEFAULT_AS_OF, keep_days: int = KEEP_DAYS) -> DataFrame:
    """All loans, without the member where the copy came back more than ``keep_days`` before ``as_of``.

    A return dated before its loan does not count. The latest return that is old
    enough decides for every loan of its id: if that one is before a loan, all are.
    """
    last_day = F.date_sub(as_date(as_of), keep_days)
    back = (t.get("loan_returns").filter(F.col("returned_on") <= last_day)
            .groupBy("loan_id").agg(F.max("returned_on").alias("back_on")))
    over = F.coalesce(F.col("back_on") >= F.col("loan_date"), F.lit(False))
    return (t.book_loans.join(back, "loan_id", "left")
            .withColumn("user_id", F.when(~over, F.col("user_id"))).select(*t.book_loans.columns))


def anonymous_requests(t: Tables, as_of=DEFAULT_AS_OF, keep_days: int = KEEP_DAYS) -> DataFrame:
    """All borrow requests, without the member where they are at least ``keep_days`` old."""
    recent = utc_date("requested_at") > F.date_sub(as_date(as_of), keep_days)
    return t.borrow_requests.withColumn("user_id", F.when(recent, F.col("user_id")))


def anonymise_history(t: Tables, output: str, as_of=DEFAULT_AS_OF, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Write both tables anew under ``output``, by their own names; returns the loans written."""
    loans = os.path.join(output, "book_loans.parquet")
    anonymous_loans(t, as_of, keep_days).write.parquet(loans)
    anonymous_requests(t, as_of, keep_days).write.parquet(os.path.join(output, "borrow_requests.parquet"))
    return t.spark.read.schema(t.book_loans.schema).parquet(loans)


PRIVACY_FUNCS = {"anonymous_loans": anonymous_loans, "anonymous_requests": anonymous_requests}
PRIVACY_SQLS = {"anonymous_loans": ANONYMOUS_LOANS_SQL, "anonymous_requests": ANONYMOUS_REQUESTS_SQL}
