"""Holdings, circulation and fee reports for branch managers and the catalogue team.

Loans are always reduced before they meet the catalogue: counted per copy
(and per member or month where the report needs it), so each join sees one
row per copy rather than one per loan, and map-side partial aggregation
absorbs hot copies and the shared reading-room account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.functions.lending import as_date, full_name, is_weekend, late_fee_rate, utc_date
from shelfmark.plans.described import (book_country_names, overdue_days_per_copy,
                                       reading_material_copies)
from shelfmark.plans.reports import DEFAULT_AS_OF, loans_per_book
from shelfmark.sources.catalog import Tables

HISTORY_START, HISTORY_END = dt.date(2023, 12, 1), dt.date(2023, 12, 31)


def _zero(*cols: str) -> list[F.Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]


# --------------------------------------------------------------------------
LIBRARY_CIRCULATION_SUMMARY_SQL = """
WITH c AS (SELECT library_id, COUNT(*) AS copies FROM book_instances GROUP BY library_id),
l AS (
  SELECT bi.library_id, COUNT(*) AS loans, COUNT(DISTINCT bl.user_id) AS borrowers,
         COUNT(*) FILTER (WHERE bl.due_date >= DATE '2023-12-15') AS active_loans,
         COUNT(*) FILTER (WHERE bl.due_date < DATE '2023-12-15') AS overdue_loans
  FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
  GROUP BY bi.library_id)
SELECT lib.library_id, lib.library_name, COALESCE(c.copies, 0) AS copies,
       COALESCE(l.loans, 0) AS loans, COALESCE(l.borrowers, 0) AS borrowers,
       COALESCE(l.active_loans, 0) AS active_loans, COALESCE(l.overdue_loans, 0) AS overdue_loans
FROM libraries lib LEFT JOIN c ON c.library_id = lib.library_id
LEFT JOIN l ON l.library_id = lib.library_id
"""


def library_circulation_summary(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per branch: copies, loans, distinct borrowers, and loans active or overdue at ``as_of``."""
    day = as_date(as_of)
    copies = t.book_instances.select("instance_id", "library_id").filter(
        F.col("library_id").isNotNull())
    per_copy_member = (t.book_loans.groupBy("instance_id", "user_id")
                       .agg(F.count(F.lit(1)).alias("loans"),
                            F.count(F.when(F.col("due_date") >= day, 1)).alias("active_loans"),
                            F.count(F.when(F.col("due_date") < day, 1)).alias("overdue_loans")))
    per_branch = (per_copy_member.join(copies, "instance_id")
                  .groupBy("library_id")
                  .agg(F.sum("loans").alias("loans"),
                       F.countDistinct("user_id").alias("borrowers"),
                       F.sum("active_loans").alias("active_loans"),
                       F.sum("overdue_loans").alias("overdue_loans")))
    holdings = copies.groupBy("library_id").agg(F.count(F.lit(1)).alias("copies"))
    return (t.libraries.select("library_id", "library_name")
            .join(holdings, "library_id", "left").join(per_branch, "library_id", "left")
            .select("library_id", "library_name",
                    *_zero("copies", "loans", "borrowers", "active_loans", "overdue_loans")))


# --------------------------------------------------------------------------
OVERDUE_LOAN_DETAILS_SQL = """
WITH rm AS (
  SELECT bi.instance_id, COALESCE(b.book_type_id = 1, FALSE) AS is_rm
  FROM book_instances bi LEFT JOIN books b ON b.book_id = bi.book_id),
d AS (
  SELECT bl.loan_id, bl.user_id, bl.instance_id, bl.due_date,
         CAST(DATE '2023-12-15' - bl.due_date AS INTEGER) AS days_overdue,
         COALESCE(rm.is_rm, FALSE) AS is_reading_material
  FROM book_loans bl LEFT JOIN rm ON rm.instance_id = bl.instance_id
  WHERE bl.due_date < DATE '2023-12-15')
SELECT *, CAST(CASE WHEN month(DATE '2023-12-15') BETWEEN 6 AND 9
              THEN CASE WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 30 END
              WHEN is_reading_material THEN 50
              WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 40 END AS INTEGER)
          AS late_fee_per_day,
       CAST(days_overdue * late_fee_per_day AS BIGINT) AS fee
FROM d
"""


def overdue_loan_details(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every loan overdue at ``as_of`` with days overdue, daily rate and fee."""
    day = as_date(as_of)
    return (t.book_loans.filter(F.col("due_date") < day)
            .join(reading_material_copies(t), "instance_id", "left")
            .select("loan_id", "user_id", "instance_id", "due_date",
                    F.datediff(day, F.col("due_date")).alias("days_overdue"),
                    F.coalesce("is_reading_material", F.lit(False)).alias("is_reading_material"))
            .withColumn("late_fee_per_day", late_fee_rate(day, F.col("is_reading_material")))
            .withColumn("fee", (F.col("days_overdue") * F.col("late_fee_per_day")).cast("long")))


# --------------------------------------------------------------------------
COPIES_NEVER_LENT_SQL = """
SELECT instance_id, book_id, library_id, instance_code FROM book_instances bi
WHERE NOT EXISTS (SELECT 1 FROM book_loans bl WHERE bl.instance_id = bi.instance_id)
"""


def copies_never_lent(t: Tables) -> DataFrame:
    """Copies that no loan row has ever named."""
    lent = t.book_loans.select("instance_id").filter(F.col("instance_id").isNotNull()).distinct()
    return (t.book_instances.join(lent, "instance_id", "left_anti")
            .select("instance_id", "book_id", "library_id", "instance_code"))


BOOKS_WITHOUT_COPIES_SQL = """
SELECT book_id, title, book_type_id FROM books b
WHERE NOT EXISTS (SELECT 1 FROM book_instances bi WHERE bi.book_id = b.book_id)
"""


def books_without_copies(t: Tables) -> DataFrame:
    """Catalogued books with no physical copy in any branch."""
    held = t.book_instances.select("book_id").filter(F.col("book_id").isNotNull()).distinct()
    return t.books.join(held, "book_id", "left_anti").select("book_id", "title", "book_type_id")


MEMBERS_WITHOUT_LOANS_SQL = """
SELECT user_id, user_name FROM users u
WHERE NOT EXISTS (SELECT 1 FROM book_loans bl WHERE bl.user_id = u.user_id)
"""


def members_without_loans(t: Tables) -> DataFrame:
    """Members that no loan row names."""
    borrowers = t.book_loans.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return t.users.join(borrowers, "user_id", "left_anti").select("user_id", "user_name")


# --------------------------------------------------------------------------
SHARED_COUNTRY_NAMES_SQL = """
WITH names AS (
  SELECT country_name, COUNT(*) AS id_count, list_sort(list(country_id)) AS country_ids
  FROM countries GROUP BY country_name HAVING COUNT(*) >= 2)
SELECT n.country_name, n.id_count, n.country_ids,
       (SELECT COUNT(*) FROM authors a JOIN countries c ON c.country_id = a.country_id
        WHERE c.country_name = n.country_name) AS author_count
FROM names n
"""


def shared_country_names(t: Tables) -> DataFrame:
    """Country names held by several ids, with the ids and their authors."""
    names = (t.countries.groupBy("country_name")
             .agg(F.count(F.lit(1)).alias("id_count"),
                  F.array_sort(F.collect_list("country_id")).alias("country_ids"))
             .filter(F.col("id_count") >= 2))
    authors = (t.authors.filter(F.col("country_id").isNotNull())
               .groupBy("country_id").agg(F.count(F.lit(1)).alias("n"))
               .join(t.countries.select("country_id", "country_name"), "country_id")
               .groupBy("country_name").agg(F.sum("n").alias("author_count")))
    return (names.join(authors, "country_name", "left")
            .select("country_name", "id_count", "country_ids", *_zero("author_count")))


NAMESAKE_MEMBERS_SQL = """
WITH names AS (SELECT user_name, COUNT(*) AS member_count FROM users
               WHERE user_name IS NOT NULL GROUP BY user_name HAVING COUNT(*) >= 2)
SELECT n.user_name, n.member_count,
       (SELECT COUNT(*) FROM book_loans bl JOIN users u ON u.user_id = bl.user_id
        WHERE u.user_name = n.user_name) AS loan_count
FROM names n
"""


def namesake_members(t: Tables) -> DataFrame:
    """Member names shared by several ids, with the loan rows of those ids."""
    users = t.users.filter(F.col("user_name").isNotNull())
    names = (users.groupBy("user_name").agg(F.count(F.lit(1)).alias("member_count"))
             .filter(F.col("member_count") >= 2))
    per_member = (t.book_loans.filter(F.col("user_id").isNotNull())
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    loans = (users.join(names.select("user_name"), "user_name", "left_semi")
             .join(per_member, "user_id").groupBy("user_name").agg(F.sum("n").alias("loan_count")))
    return (names.join(loans, "user_name", "left")
            .select("user_name", "member_count", *_zero("loan_count")))


# --------------------------------------------------------------------------
MONTHLY_LOANS_BY_LIBRARY_SQL = """
SELECT bi.library_id, CAST(date_trunc('month', bl.loan_date) AS DATE) AS month,
       COUNT(*) AS loans, COUNT(DISTINCT bl.user_id) AS borrowers
FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
JOIN libraries l ON l.library_id = bi.library_id
GROUP BY 1, 2
"""


def _branch_copies(t: Tables) -> DataFrame:
    return (t.book_instances.select("instance_id", "library_id")
            .join(t.libraries.select("library_id"), "library_id", "left_semi"))


def monthly_loans_by_library(t: Tables) -> DataFrame:
    """Loans and distinct borrowers per branch and calendar month of the loan date."""
    per_copy = (t.book_loans.withColumn("month", F.trunc("loan_date", "month"))
                .groupBy("instance_id", "month", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_copy.join(_branch_copies(t), "instance_id")
            .groupBy("library_id", "month")
            .agg(F.sum("n").alias("loans"), F.countDistinct("user_id").alias("borrowers")))


# --------------------------------------------------------------------------
TOP_TITLES_PER_GENRE_SQL = """
WITH per_book AS (
  SELECT bi.book_id, COUNT(*) AS n FROM book_loans bl
  JOIN book_instances bi ON bi.instance_id = bl.instance_id GROUP BY bi.book_id),
ranked AS (
  SELECT bt.book_type_id, bt.type_name AS genre,
         CAST(row_number() OVER (PARTITION BY bt.book_type_id
                                 ORDER BY COALESCE(pb.n, 0) DESC, b.book_id) AS INTEGER) AS rank,
         b.book_id, b.title, COALESCE(pb.n, 0) AS loans
  FROM books b JOIN book_types bt ON bt.book_type_id = b.book_type_id
  LEFT JOIN per_book pb ON pb.book_id = b.book_id)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_titles_per_genre(t: Tables, k: int = 10) -> DataFrame:
    """The k most borrowed books of each genre, ties to the smaller book id."""
    types = t.book_types.select("book_type_id", F.col("type_name").alias("genre"))
    ranked = (t.books.select("book_id", "title", "book_type_id").join(types, "book_type_id")
              .join(loans_per_book(t), "book_id", "left")
              .withColumn("loans", F.coalesce("loans", F.lit(0)).cast("long")))
    w = Window.partitionBy("book_type_id").orderBy(F.desc("loans"), F.asc("book_id"))
    return (ranked.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("book_type_id", "genre", F.col("rank").cast("int"), "book_id", "title",
                    "loans"))


# --------------------------------------------------------------------------
LIBRARY_GENRE_MIX_SQL = """
WITH tot AS (SELECT library_id, COUNT(*) AS n FROM book_instances GROUP BY library_id)
SELECT l.library_id, bt.book_type_id, bt.type_name AS genre, COUNT(*) AS copies,
       COUNT(*) / MAX(tot.n) AS share
FROM libraries l JOIN book_instances bi ON bi.library_id = l.library_id
JOIN books b ON b.book_id = bi.book_id
JOIN book_types bt ON bt.book_type_id = b.book_type_id
JOIN tot ON tot.library_id = l.library_id
GROUP BY l.library_id, bt.book_type_id, bt.type_name
"""


def library_genre_mix(t: Tables) -> DataFrame:
    """Each branch's copies per genre and their share of all its copies."""
    copies = (t.book_instances.select("library_id", "book_id")
              .join(t.libraries.select("library_id"), "library_id", "left_semi"))
    totals = copies.groupBy("library_id").agg(F.count(F.lit(1)).alias("total"))
    per_book = copies.groupBy("library_id", "book_id").agg(F.count(F.lit(1)).alias("n"))
    types = t.book_types.select("book_type_id", F.col("type_name").alias("genre"))
    return (per_book.join(t.books.select("book_id", "book_type_id"), "book_id")
            .join(types, "book_type_id")
            .groupBy("library_id", "book_type_id", "genre").agg(F.sum("n").alias("copies"))
            .join(totals, "library_id")
            .select("library_id", "book_type_id", "genre", F.col("copies").cast("long"),
                    (F.col("copies") / F.col("total")).alias("share")))


# --------------------------------------------------------------------------
AUTHOR_CATALOGUE_SUMMARY_SQL = """
WITH written AS (
  SELECT au.author_id, b.book_id,
         bool_or(COALESCE(upper(au.authorship_type) = 'MAIN AUTHOR', FALSE)) AS main
  FROM authorship au JOIN books b ON b.book_id = au.book_id GROUP BY 1, 2),
copies AS (SELECT book_id, COUNT(*) AS n FROM book_instances GROUP BY book_id),
loans AS (SELECT bi.book_id, COUNT(*) AS n FROM book_loans bl
          JOIN book_instances bi ON bi.instance_id = bl.instance_id GROUP BY bi.book_id),
per_author AS (
  SELECT w.author_id, COUNT(*) AS books, COUNT(*) FILTER (WHERE w.main) AS main_books,
         SUM(COALESCE(c.n, 0)) AS copies, SUM(COALESCE(l.n, 0)) AS loans
  FROM written w LEFT JOIN copies c ON c.book_id = w.book_id
  LEFT JOIN loans l ON l.book_id = w.book_id GROUP BY w.author_id)
SELECT a.author_id, a.author_name || ' ' || a.surname AS author,
       COALESCE(p.books, 0) AS books, COALESCE(p.main_books, 0) AS main_books,
       CAST(COALESCE(p.copies, 0) AS BIGINT) AS copies, CAST(COALESCE(p.loans, 0) AS BIGINT) AS loans
FROM authors a LEFT JOIN per_author p ON p.author_id = a.author_id
"""


def author_catalogue_summary(t: Tables) -> DataFrame:
    """Per author: books, books as main author, copies of them and loans of those copies."""
    written = (t.authorship.select("author_id", "book_id",
                                   (F.upper("authorship_type") == "MAIN AUTHOR").alias("main"))
               .join(t.books.select("book_id"), "book_id")
               .groupBy("author_id", "book_id")
               .agg(F.bool_or(F.coalesce("main", F.lit(False))).alias("main")))
    copies = (t.book_instances.filter(F.col("book_id").isNotNull())
              .groupBy("book_id").agg(F.count(F.lit(1)).alias("copies")))
    per_author = (written.join(copies, "book_id", "left").join(loans_per_book(t), "book_id", "left")
                  .groupBy("author_id")
                  .agg(F.count(F.lit(1)).alias("books"),
                       F.count(F.when(F.col("main"), 1)).alias("main_books"),
                       F.sum("copies").alias("copies"), F.sum("loans").alias("loans")))
    return (t.authors.select("author_id", full_name().alias("author"))
            .join(per_author, "author_id", "left")
            .select("author_id", "author", *_zero("books", "main_books", "copies", "loans")))


# --------------------------------------------------------------------------
LOANS_BY_AUTHOR_COUNTRY_SQL = """
WITH pairs AS (
  SELECT DISTINCT c.country_name, b.book_id
  FROM authorship au JOIN books b ON b.book_id = au.book_id
  JOIN authors a ON a.author_id = au.author_id
  JOIN countries c ON c.country_id = a.country_id),
loans AS (SELECT bi.book_id, COUNT(*) AS n FROM book_loans bl
          JOIN book_instances bi ON bi.instance_id = bl.instance_id GROUP BY bi.book_id)
SELECT n.country_name, CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS loans
FROM (SELECT DISTINCT country_name FROM countries) n
LEFT JOIN pairs p ON p.country_name = n.country_name
LEFT JOIN loans l ON l.book_id = p.book_id
GROUP BY n.country_name
"""


def loans_by_author_country(t: Tables) -> DataFrame:
    """Loans per author country name, each loan once per name among its book's authors."""
    per_name = (book_country_names(t).join(loans_per_book(t), "book_id")
                .groupBy("country_name").agg(F.sum("loans").alias("loans")))
    return (t.countries.select("country_name").distinct()
            .join(per_name, "country_name", "left")
            .select("country_name", *_zero("loans")))


# --------------------------------------------------------------------------
LOAN_LENGTH_PROFILE_SQL = """
SELECT CAST(due_date - loan_date AS INTEGER) AS length_days, COUNT(*) AS loans,
       COUNT(*) / (SELECT COUNT(*) FROM book_loans
                   WHERE loan_date IS NOT NULL AND due_date IS NOT NULL) AS share
FROM book_loans WHERE loan_date IS NOT NULL AND due_date IS NOT NULL
GROUP BY 1
"""


def loan_length_profile(t: Tables) -> DataFrame:
    """Loans per length in days (due date minus loan date) and their share."""
    dated = t.book_loans.filter(F.col("loan_date").isNotNull() & F.col("due_date").isNotNull())
    total = dated.agg(F.count(F.lit(1))).scalar()
    return (dated.groupBy(F.datediff("due_date", "loan_date").alias("length_days"))
            .agg(F.count(F.lit(1)).alias("loans"))
            .withColumn("share", F.col("loans") / total))


# --------------------------------------------------------------------------
MEMBER_BORROWING_SUMMARY_SQL = """
SELECT u.user_id, u.user_name, COUNT(*) AS loans, COUNT(DISTINCT bl.instance_id) AS distinct_copies,
       MIN(bl.loan_date) AS first_loan_date, MAX(bl.loan_date) AS last_loan_date,
       COUNT(*) FILTER (WHERE bl.due_date >= DATE '2023-12-15') AS active_loans,
       COUNT(*) FILTER (WHERE bl.due_date < DATE '2023-12-15') AS overdue_loans
FROM users u JOIN book_loans bl ON bl.user_id = u.user_id
GROUP BY u.user_id, u.user_name
"""


def member_borrowing_summary(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per borrowing member: loans, distinct copies, first and last loan, active and overdue."""
    day = as_date(as_of)
    per_member = (t.book_loans.filter(F.col("user_id").isNotNull())
                  .groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("loans"),
                       F.countDistinct("instance_id").alias("distinct_copies"),
                       F.min("loan_date").alias("first_loan_date"),
                       F.max("loan_date").alias("last_loan_date"),
                       F.count(F.when(F.col("due_date") >= day, 1)).alias("active_loans"),
                       F.count(F.when(F.col("due_date") < day, 1)).alias("overdue_loans")))
    return t.users.join(per_member, "user_id").select(
        "user_id", "user_name", "loans", "distinct_copies", "first_loan_date", "last_loan_date",
        "active_loans", "overdue_loans")


# --------------------------------------------------------------------------
FEE_RATE_CALENDAR_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(MIN(loan_date), MAX(loan_date), INTERVAL 1 DAY)) AS DATE)
         AS day FROM book_loans),
flags AS (SELECT unnest([FALSE, TRUE]) AS is_reading_material)
SELECT day, is_reading_material, dayofweek(day) IN (0, 6) AS is_weekend,
       CASE WHEN month(day) BETWEEN 6 AND 9
            THEN CASE WHEN dayofweek(day) IN (0, 6) THEN 20 ELSE 30 END
            WHEN is_reading_material THEN 50
            WHEN dayofweek(day) IN (0, 6) THEN 20 ELSE 40 END AS late_fee_per_day
FROM days, flags
"""


def fee_rate_calendar(t: Tables) -> DataFrame:
    """Daily late-fee rates from the first to the last loan date, for both genre classes.

    The calendar is generated from the loan table's date range, so its size
    is bounded by the number of days, not by the number of loans.
    """
    span = t.book_loans.agg(F.min("loan_date").alias("lo"), F.max("loan_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    flags = F.explode(F.array(F.lit(False), F.lit(True))).alias("is_reading_material")
    return (days.select("day", flags)
            .select("day", "is_reading_material", is_weekend("day").alias("is_weekend"),
                    late_fee_rate(F.col("day"), F.col("is_reading_material"))
                    .alias("late_fee_per_day")))


# --------------------------------------------------------------------------
LATE_ARRIVING_LOANS_SQL = """
SELECT loan_id, user_id, loan_date, received_at,
       CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - loan_date AS INTEGER) AS lag_days
FROM book_loans
WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) - loan_date > 1
"""


def late_arriving_loans(t: Tables) -> DataFrame:
    """Loan rows that reached the table more than a day after their loan date."""
    return (t.book_loans
            .withColumn("lag_days", F.datediff(utc_date("received_at"), F.col("loan_date")))
            .filter(F.col("lag_days") > 1)
            .select("loan_id", "user_id", "loan_date", "received_at", "lag_days"))


# --------------------------------------------------------------------------
LIBRARY_OUTSTANDING_FEES_SQL = """
WITH od AS (
  SELECT bi.library_id, COALESCE(b.book_type_id = 1, FALSE) AS is_rm,
         DATE '2023-12-15' - bl.due_date AS days
  FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
  LEFT JOIN books b ON b.book_id = bi.book_id
  WHERE bl.due_date < DATE '2023-12-15'),
per AS (
  SELECT library_id, COUNT(*) AS overdue_loans,
         SUM(days * CASE WHEN month(DATE '2023-12-15') BETWEEN 6 AND 9
                         THEN CASE WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 30 END
                         WHEN is_rm THEN 50
                         WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 40 END) AS fees
  FROM od GROUP BY library_id)
SELECT l.library_id, l.library_name, COALESCE(p.overdue_loans, 0) AS overdue_loans,
       CAST(COALESCE(p.fees, 0) AS BIGINT) AS fees
FROM libraries l LEFT JOIN per p ON p.library_id = l.library_id
"""


def library_outstanding_fees(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per branch: loans overdue at ``as_of`` and their late fees under the full tariff."""
    day = as_date(as_of)
    per_copy = (overdue_days_per_copy(t, as_of).groupBy("instance_id")
                .agg(F.sum("loans").alias("loans"), F.sum("days").alias("days")))
    copies = (t.book_instances.select("instance_id", "library_id")
              .filter(F.col("library_id").isNotNull())
              .join(reading_material_copies(t), "instance_id"))
    per_branch = (per_copy.join(copies, "instance_id")
                  .groupBy("library_id")
                  .agg(F.sum("loans").alias("overdue_loans"),
                       F.sum(F.col("days") * late_fee_rate(day, F.col("is_reading_material")))
                       .alias("fees")))
    return (t.libraries.select("library_id", "library_name")
            .join(per_branch, "library_id", "left")
            .select("library_id", "library_name", *_zero("overdue_loans", "fees")))


# --------------------------------------------------------------------------
OUTSTANDING_FEE_HISTORY_SQL = """
WITH rm AS (
  SELECT bi.instance_id, COALESCE(b.book_type_id = 1, FALSE) AS is_rm
  FROM book_instances bi LEFT JOIN books b ON b.book_id = bi.book_id),
l AS (SELECT bl.due_date, COALESCE(rm.is_rm, FALSE) AS is_rm FROM book_loans bl
      LEFT JOIN rm ON rm.instance_id = bl.instance_id WHERE bl.due_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2023-12-31',
                                            INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, COUNT(l.due_date) AS overdue_loans,
       CAST(COALESCE(SUM((d.day - l.due_date) *
           CASE WHEN month(d.day) BETWEEN 6 AND 9
                THEN CASE WHEN dayofweek(d.day) IN (0, 6) THEN 20 ELSE 30 END
                WHEN l.is_rm THEN 50
                WHEN dayofweek(d.day) IN (0, 6) THEN 20 ELSE 40 END), 0) AS BIGINT) AS fees
FROM days d LEFT JOIN l ON l.due_date < d.day
GROUP BY d.day
"""


def outstanding_fee_history(t: Tables, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Per day of [start, end]: loans overdue that day and their fees at that day's rate.

    Loans are first reduced to counts per (due date, genre class). For a day d
    the fee over a class is rate(d) x (d x N - sum(due x n)) over due dates
    before d, so running sums over due dates give every day without pairing
    days with loans. The running window covers one row per distinct due date
    and day, a table bounded by the calendar rather than by the loan count.
    """
    lo, hi = as_date(start), as_date(end)
    per_copy_due = (t.book_loans.filter(F.col("due_date").isNotNull())
                    .groupBy("instance_id", "due_date").agg(F.count(F.lit(1)).alias("n")))
    per_due = (per_copy_due.join(reading_material_copies(t), "instance_id", "left")
               .withColumn("rm", F.coalesce("is_reading_material", F.lit(False)))
               .groupBy("due_date")
               .agg(F.sum(F.when(F.col("rm"), F.col("n")).otherwise(0)).alias("n_rm"),
                    F.sum(F.when(~F.col("rm"), F.col("n")).otherwise(0)).alias("n_other"))
               .filter(F.col("due_date") < hi))
    epoch = F.unix_date
    events = (per_due.select(epoch("due_date").alias("at"), F.lit(1).alias("kind"),
                             "n_rm", "n_other",
                             (epoch("due_date").cast("long") * F.col("n_rm")).alias("s_rm"),
                             (epoch("due_date").cast("long") * F.col("n_other")).alias("s_other"))
              .unionByName(
                  t.book_loans.sparkSession.range(1)
                  .select(F.explode(F.sequence(lo, hi)).alias("day"))
                  .select(epoch("day").alias("at"), F.lit(0).alias("kind"),
                          *[F.lit(0).cast("long").alias(c)
                            for c in ("n_rm", "n_other", "s_rm", "s_other")])))
    # Days sort before due dates on the same day: a loan due on d is not yet overdue on d.
    running = Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    totals = events.select("at", "kind", *[F.sum(c).over(running).alias(c)
                                           for c in ("n_rm", "n_other", "s_rm", "s_other")])
    day = F.date_from_unix_date("at")
    at = F.col("at").cast("long")
    fee_rm = late_fee_rate(day, F.lit(True)) * (at * F.col("n_rm") - F.col("s_rm"))
    fee_other = late_fee_rate(day, F.lit(False)) * (at * F.col("n_other") - F.col("s_other"))
    return (totals.filter(F.col("kind") == 0)
            .select(day.alias("day"),
                    (F.col("n_rm") + F.col("n_other")).cast("long").alias("overdue_loans"),
                    (fee_rm + fee_other).cast("long").alias("fees")))


CIRCULATION_FUNCS = {
    "library_circulation_summary": library_circulation_summary,
    "overdue_loan_details": overdue_loan_details,
    "copies_never_lent": copies_never_lent,
    "books_without_copies": books_without_copies,
    "members_without_loans": members_without_loans,
    "shared_country_names": shared_country_names,
    "namesake_members": namesake_members,
    "monthly_loans_by_library": monthly_loans_by_library,
    "top_titles_per_genre": top_titles_per_genre,
    "library_genre_mix": library_genre_mix,
    "author_catalogue_summary": author_catalogue_summary,
    "loans_by_author_country": loans_by_author_country,
    "loan_length_profile": loan_length_profile,
    "member_borrowing_summary": member_borrowing_summary,
    "fee_rate_calendar": fee_rate_calendar,
    "late_arriving_loans": late_arriving_loans,
    "library_outstanding_fees": library_outstanding_fees,
    "outstanding_fee_history": outstanding_fee_history,
}

CIRCULATION_SQLS = {
    "library_circulation_summary": LIBRARY_CIRCULATION_SUMMARY_SQL,
    "overdue_loan_details": OVERDUE_LOAN_DETAILS_SQL,
    "copies_never_lent": COPIES_NEVER_LENT_SQL,
    "books_without_copies": BOOKS_WITHOUT_COPIES_SQL,
    "members_without_loans": MEMBERS_WITHOUT_LOANS_SQL,
    "shared_country_names": SHARED_COUNTRY_NAMES_SQL,
    "namesake_members": NAMESAKE_MEMBERS_SQL,
    "monthly_loans_by_library": MONTHLY_LOANS_BY_LIBRARY_SQL,
    "top_titles_per_genre": TOP_TITLES_PER_GENRE_SQL,
    "library_genre_mix": LIBRARY_GENRE_MIX_SQL,
    "author_catalogue_summary": AUTHOR_CATALOGUE_SUMMARY_SQL,
    "loans_by_author_country": LOANS_BY_AUTHOR_COUNTRY_SQL,
    "loan_length_profile": LOAN_LENGTH_PROFILE_SQL,
    "member_borrowing_summary": MEMBER_BORROWING_SUMMARY_SQL,
    "fee_rate_calendar": FEE_RATE_CALENDAR_SQL,
    "late_arriving_loans": LATE_ARRIVING_LOANS_SQL,
    "library_outstanding_fees": LIBRARY_OUTSTANDING_FEES_SQL,
    "outstanding_fee_history": OUTSTANDING_FEE_HISTORY_SQL,
}
