"""Forecast of the loans that each branch will make, for planning its staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.functions.lending import as_date
from shelfmark.sources.catalog import Tables
from shelfmark.sources.steps import written

FIRST_DAY = "2024-06-01"
DAYS = 30
WEEKS = 26   # weeks of loans that a forecast rests on

FORECAST_BRANCH_LOANS_SQL = """
WITH lent AS (
  SELECT library_id, loan_date AS day, COUNT(*) AS loans,
         COUNT(*) FILTER (loan_date < DATE '2024-06-01' AND received_at < TIMESTAMP '2024-06-01') AS known
  FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
  WHERE loan_date BETWEEN DATE '2024-06-01' - 182 AND DATE '2024-06-30' AND library_id IS NOT NULL GROUP BY ALL),
branches AS (SELECT library_id, SUM(known) / 26 AS weekly FROM lent GROUP BY library_id),
weekdays AS (SELECT dayofweek(day) AS weekday, SUM(known) / SUM(SUM(known)) OVER () AS share FROM lent GROUP BY ALL),
days AS (SELECT library_id, CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day
         FROM libraries)
SELECT d.library_id, d.day, COALESCE(b.weekly * w.share, 0) AS expected_loans, COALESCE(l.loans, 0) AS actual_loans
FROM days d LEFT JOIN branches b ON b.library_id = d.library_id
LEFT JOIN weekdays w ON w.weekday = dayofweek(d.day)
LEFT JOIN lent l ON l.library_id = d.library_id AND l.day = d.day
"""


def forecast_branch_loans(t: Tables, first_day: str = FIRST_DAY, days: int = DAYS, weeks: int = WEEKS) -> DataFrame:
    """Expected and actual loans of each branch on each of ``days`` days from ``first_day``.

    A branch is expected to lend as much per week as in the ``weeks`` weeks before,
    spread over the week as the loans of all branches are: one branch alone has too
    few loans to tell its weekdays apart. Only loans that were lent and had arrived
    before ``first_day`` count.
    """
    start = as_date(first_day)
    known = ((F.col("loan_date") < start)
             & (F.col("received_at") < F.lit(f"{first_day} 00:00:00 UTC").cast("timestamp")))
    period = F.col("loan_date").between(F.date_sub(start, 7 * weeks), F.date_add(start, days - 1))
    copies = t.book_instances.select("instance_id", "library_id").filter(F.col("library_id").isNotNull())
    lent = written(t.book_loans.filter(period).groupBy("instance_id", F.col("loan_date").alias("day"))
                   .agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(known, 1)).alias("known"))
                   .join(copies, "instance_id").groupBy("library_id", "day")
                   .agg(F.sum("loans").alias("loans"), F.sum("known").alias("known")))
    branches = lent.groupBy("library_id").agg((F.sum("known") / weeks).alias("weekly"))
    # Seven rows, so one task adds them up.
    weekdays = (lent.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("known").alias("known"))
                .select("weekday", F.try_divide("known", F.sum("known").over(Window.partitionBy())).alias("share")))
    return (t.libraries.select("library_id", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
            .withColumn("weekday", F.dayofweek("day"))
            .join(branches, "library_id", "left").join(weekdays, "weekday", "left")
            .join(lent.drop("known"), ["library_id", "day"], "left")
            .select("library_id", "day",
                    F.coalesce(F.col("weekly") * F.col("share"), F.lit(0.0)).alias("expected_loans"),
                    F.coalesce("loans", F.lit(0).cast("long")).alias("actual_loans")))


FORECAST_FUNCS = {"forecast_branch_loans": forecast_branch_loans}
FORECAST_SQLS = {"forecast_branch_loans": FORECAST_BRANCH_LOANS_SQL}
