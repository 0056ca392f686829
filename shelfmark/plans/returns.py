"""Returned copies: their settlement, and reports that take them and closed days into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.functions.lending import as_date, late_fee_rate
from shelfmark.plans.described import reading_material_copies
from shelfmark.plans.reports import DEFAULT_AS_OF
from shelfmark.sources.catalog import Tables


def returned_loans(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ids of loans whose copy was back by ``as_of``, once each."""
    return (t.get("loan_returns").filter(F.col("returned_on") <= as_date(as_of))
            .select("loan_id").distinct())


# --------------------------------------------------------------------------
MEMBER_OVERDUE_AGING_SQL = """
WITH overdue AS (
  SELECT user_id, DATE '2023-12-15' - due_date AS days FROM book_loans bl
  WHERE due_date < DATE '2023-12-15'
    AND NOT EXISTS (SELECT 1 FROM loan_returns r
                    WHERE r.loan_id = bl.loan_id AND r.returned_on <= DATE '2023-12-15'))
SELECT u.user_id, u.user_name, COUNT(*) AS overdue_loans,
       COUNT(*) FILTER (days <= 7) AS days_1_7,
       COUNT(*) FILTER (days BETWEEN 8 AND 30) AS days_8_30,
       COUNT(*) FILTER (days BETWEEN 31 AND 90) AS days_31_90,
       COUNT(*) FILTER (days > 90) AS days_over_90
FROM overdue JOIN users u ON u.user_id = overdue.user_id GROUP BY u.user_id, u.user_name
"""


def member_overdue_aging(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans still out and overdue at ``as_of`` per member, by how long they have been overdue."""
    days = F.datediff(as_date(as_of), "due_date")
    band = lambda low, high: F.count(F.when(days.between(low, high), 1))
    overdue = (t.book_loans.filter(F.col("due_date") < as_date(as_of))
               .join(returned_loans(t, as_of), "loan_id", "left_anti")
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("overdue_loans"), band(1, 7).alias("days_1_7"),
                    band(8, 30).alias("days_8_30"), band(31, 90).alias("days_31_90"),
                    F.count(F.when(days > 90, 1)).alias("days_over_90")))
    return t.users.join(overdue, "user_id").select("user_id", "user_name", *overdue.columns[1:])


# --------------------------------------------------------------------------
COPY_TURNOVER_BY_GENRE_SQL = """
WITH copies AS (
  SELECT bt.book_type_id, bt.type_name AS genre, bi.instance_id
  FROM book_types bt JOIN books b ON b.book_type_id = bt.book_type_id
  JOIN book_instances bi ON bi.book_id = b.book_id),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(loan_date)),
                                     date_trunc('month', MAX(loan_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM book_loans),
held AS (SELECT book_type_id, genre, COUNT(*) AS copies FROM copies GROUP BY ALL),
lent AS (
  SELECT book_type_id, CAST(date_trunc('month', loan_date) AS DATE) AS month, COUNT(*) AS loans
  FROM book_loans bl JOIN copies c ON c.instance_id = bl.instance_id GROUP BY ALL)
SELECT h.book_type_id, h.genre, m.month, h.copies, COALESCE(l.loans, 0) AS loans,
       COALESCE(l.loans, 0) / h.copies AS turnover
FROM held h CROSS JOIN months m
LEFT JOIN lent l ON l.book_type_id = h.book_type_id AND l.month = m.month
"""


def copy_turnover_by_genre(t: Tables) -> DataFrame:
    """Loans per copy of each genre in each month of the loan period, idle months included.

    Loans are counted per copy and month before they meet the catalogue.
    """
    copies = (t.book_instances.select("instance_id", "book_id")
              .join(t.books.select("book_id", "book_type_id"), "book_id"))
    month = F.trunc("loan_date", "month")
    lent = (t.book_loans.groupBy("instance_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
            .join(copies, "instance_id").groupBy("book_type_id", "month").agg(F.sum("n").alias("loans")))
    first, last = t.book_loans.agg(F.min(month), F.max(month)).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    held = copies.groupBy("book_type_id").agg(F.count(F.lit(1)).alias("copies"))
    loans = F.coalesce("loans", F.lit(0).cast("long"))
    return (t.book_types.join(held, "book_type_id").withColumn("month", F.explode(months))
            .join(lent, ["book_type_id", "month"], "left")
            .select("book_type_id", F.col("type_name").alias("genre"), "month", "copies",
                    loans.alias("loans"), (loans / F.col("copies")).alias("turnover")))


# --------------------------------------------------------------------------
LIBRARY_OPENING_HOURS_CHECK_SQL = """
SELECT library_id, 'closes_before_opening' AS violation, CAST(NULL AS BIGINT) AS loan_id,
       CAST(NULL AS DATE) AS loan_date
FROM libraries WHERE end_time <= start_time
UNION ALL
SELECT l.library_id, 'lent_while_closed', bl.loan_id, bl.loan_date
FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
JOIN libraries l ON l.library_id = bi.library_id
WHERE EXISTS (SELECT 1 FROM library_closures c WHERE c.library_id = l.library_id
              AND bl.loan_date BETWEEN c.closed_from AND c.closed_to)
"""


def library_opening_hours_check(t: Tables) -> DataFrame:
    """Branches that close before they open, and loans dated on days their branch was closed."""
    early = (t.libraries.filter(F.col("end_time") <= F.col("start_time"))
             .select("library_id", F.lit("closes_before_opening").alias("violation"),
                     F.lit(None).cast("long").alias("loan_id"), F.lit(None).cast("date").alias("loan_date")))
    closed = (t.get("library_closures").filter(F.col("closed_from") <= F.col("closed_to"))
              .select("library_id", F.explode(F.sequence("closed_from", "closed_to")).alias("loan_date"))
              .distinct())
    copies = (t.book_instances.select("instance_id", "library_id")
              .join(t.libraries.select("library_id"), "library_id"))
    lent = (t.book_loans.select("loan_id", "instance_id", "loan_date").join(copies, "instance_id")
            .join(closed, ["library_id", "loan_date"])
            .select("library_id", F.lit("lent_while_closed").alias("violation"), "loan_id", "loan_date"))
    return early.unionByName(lent)


# --------------------------------------------------------------------------
SHELF_AVAILABILITY_SQL = """
WITH last AS (
  SELECT instance_id, loan_id FROM book_loans WHERE loan_date <= DATE '2023-12-15'
  QUALIFY row_number() OVER (PARTITION BY instance_id
                             ORDER BY loan_date DESC, received_at DESC, loan_id DESC) = 1),
gone AS (
  SELECT instance_id FROM last WHERE instance_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM loan_returns r WHERE r.loan_id = last.loan_id AND r.returned_on <= DATE '2023-12-15'))
SELECT bi.library_id, bi.book_id, COUNT(*) AS copies, COUNT(g.instance_id) AS copies_out,
       COUNT(*) - COUNT(g.instance_id) AS copies_available
FROM book_instances bi JOIN libraries l ON l.library_id = bi.library_id
JOIN books b ON b.book_id = bi.book_id LEFT JOIN gone g ON g.instance_id = bi.instance_id
GROUP BY bi.library_id, bi.book_id
"""


def shelf_availability(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Copies of each book in each branch, and how many of them are out at ``as_of``."""
    last = (t.book_loans.filter((F.col("loan_date") <= as_date(as_of)) & F.col("instance_id").isNotNull())
            .groupBy("instance_id").agg(F.max(F.struct("loan_date", "received_at", "loan_id")).alias("last"))
            .select("instance_id", F.col("last.loan_id").alias("loan_id")))
    gone = (last.join(returned_loans(t, as_of), "loan_id", "left_anti")
            .select("instance_id", F.lit(1).alias("gone")))
    return (t.book_instances.join(t.libraries.select("library_id"), "library_id")
            .join(t.books.select("book_id"), "book_id").join(gone, "instance_id", "left")
            .groupBy("library_id", "book_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count("gone").alias("copies_out"))
            .withColumn("copies_available", F.col("copies") - F.col("copies_out")))


# --------------------------------------------------------------------------
SETTLE_RETURNS_SQL = """
WITH back AS (
  SELECT loan_id, MIN(returned_on) AS returned_on FROM loan_returns
  WHERE returned_on IS NOT NULL GROUP BY loan_id),
settled AS (
  SELECT bl.loan_id, bl.user_id, bl.instance_id, bl.due_date, back.returned_on,
         CAST(GREATEST(COALESCE(back.returned_on - bl.due_date, 0), 0) AS INTEGER) AS days_late,
         dayofweek(back.returned_on) IN (0, 6) AS weekend, COALESCE(b.book_type_id = 1, FALSE) AS reading_material
  FROM book_loans bl JOIN back ON back.loan_id = bl.loan_id
  LEFT JOIN book_instances bi ON bi.instance_id = bl.instance_id
  LEFT JOIN books b ON b.book_id = bi.book_id),
priced AS (
  SELECT *, CASE WHEN month(returned_on) BETWEEN 6 AND 9 THEN CASE WHEN weekend THEN 20 ELSE 30 END
                 WHEN reading_material THEN 50 WHEN weekend THEN 20 ELSE 40 END AS rate FROM settled)
SELECT loan_id, user_id, instance_id, due_date, returned_on, days_late,
       CAST(rate AS INTEGER) AS late_fee_per_day, CAST(rate * days_late AS BIGINT) AS fee
FROM priced
"""


def settle_returns(t: Tables) -> DataFrame:
    """Loans whose copy came back, with the late fee due at the return's own rate.

    The first dated scan of a loan counts. Loans that share an id are all
    settled by it, since a return does not say which of them it means.
    """
    back = (t.get("loan_returns").filter(F.col("returned_on").isNotNull())
            .groupBy("loan_id").agg(F.min("returned_on").alias("returned_on")))
    late = F.greatest(F.coalesce(F.datediff("returned_on", "due_date"), F.lit(0)), F.lit(0))
    return (t.book_loans.join(back, "loan_id").join(reading_material_copies(t), "instance_id", "left")
            .select("loan_id", "user_id", "instance_id", "due_date", "returned_on", late.alias("days_late"),
                    late_fee_rate("returned_on", F.col("is_reading_material")).alias("late_fee_per_day"))
            .withColumn("fee", F.col("late_fee_per_day").cast("long") * F.col("days_late")))


def returns_without_loan(t: Tables) -> DataFrame:
    """Scanned returns whose loan id no loan has."""
    return t.get("loan_returns").join(t.book_loans.select("loan_id").distinct(), "loan_id", "left_anti")


def run_settlement(t: Tables, quarantine: str) -> DataFrame:
    """Settle all returns; those that name no loan are written to ``quarantine``."""
    returns_without_loan(t).write.parquet(quarantine)
    return settle_returns(t)


# --------------------------------------------------------------------------
MOVED_DUE_DATES_SQL = """
WITH closed AS (
  SELECT DISTINCT library_id, CAST(unnest(generate_series(closed_from, closed_to, INTERVAL 1 DAY)) AS DATE) AS day
  FROM library_closures WHERE closed_from <= closed_to),
runs AS (
  SELECT library_id, day, day - CAST(row_number() OVER (PARTITION BY library_id ORDER BY day) AS INTEGER) AS run
  FROM closed),
reopening AS (SELECT library_id, day, max(day) OVER (PARTITION BY library_id, run) + 1 AS open_day FROM runs)
SELECT bl.loan_id, bi.library_id, bl.due_date, r.open_day AS new_due_date
FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
JOIN reopening r ON r.library_id = bi.library_id AND r.day = bl.due_date
"""


def reopening_days(t: Tables) -> DataFrame:
    """(library_id, due_date, new_due_date): each day a branch is closed, and its next open day.

    Closures that overlap or follow each other are joined into one first, so a
    row only has to look at the closures before it.
    """
    closures = t.get("library_closures").filter(F.col("closed_from") <= F.col("closed_to"))
    earlier = (Window.partitionBy("library_id").orderBy("closed_from", "closed_to")
               .rowsBetween(Window.unboundedPreceding, -1))
    in_turn = Window.partitionBy("library_id").orderBy("closed_from", "closed_to")
    apart = F.col("closed_from") > F.date_add(F.max("closed_to").over(earlier), 1)
    runs = (closures.filter(F.col("library_id").isNotNull())
            .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(in_turn))
            .groupBy("library_id", "run").agg(F.min("closed_from").alias("first"), F.max("closed_to").alias("last")))
    return runs.select("library_id", F.explode(F.sequence("first", "last")).alias("due_date"),
                       F.date_add("last", 1).alias("new_due_date"))


def _with_open_due_dates(t: Tables) -> DataFrame:
    copies = t.book_instances.select("instance_id", "library_id")
    return (t.book_loans.join(copies, "instance_id", "left")
            .join(reopening_days(t), ["library_id", "due_date"], "left"))


def moved_due_dates(t: Tables) -> DataFrame:
    """Loans due on a day their branch is closed, with its next open day as the new due date."""
    return (_with_open_due_dates(t).filter(F.col("new_due_date").isNotNull())
            .select("loan_id", "library_id", "due_date", "new_due_date"))


def move_due_dates(t: Tables, output: str) -> DataFrame:
    """Write all loans to ``output``, none of them due on a closed day; returns those that moved."""
    due = F.coalesce("new_due_date", "due_date").alias("due_date")
    columns = [due if c == "due_date" else F.col(c) for c in t.book_loans.columns]
    _with_open_due_dates(t).select(*columns).write.parquet(output)
    return moved_due_dates(t)


RETURNS_FUNCS = {
    "moved_due_dates": moved_due_dates,
    "settle_returns": settle_returns,
    "member_overdue_aging": member_overdue_aging,
    "copy_turnover_by_genre": copy_turnover_by_genre,
    "library_opening_hours_check": library_opening_hours_check,
    "shelf_availability": shelf_availability,
}

RETURNS_SQLS = {
    "moved_due_dates": MOVED_DUE_DATES_SQL,
    "settle_returns": SETTLE_RETURNS_SQL,
    "member_overdue_aging": MEMBER_OVERDUE_AGING_SQL,
    "copy_turnover_by_genre": COPY_TURNOVER_BY_GENRE_SQL,
    "library_opening_hours_check": LIBRARY_OPENING_HOURS_CHECK_SQL,
    "shelf_availability": SHELF_AVAILABILITY_SQL,
}
