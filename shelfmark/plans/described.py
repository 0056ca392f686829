"""Reports as their descriptions ask, where the original queries compute something else.

Each function states the behaviour it delivers; the as-written forms stay in
:mod:`shelfmark.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.functions.lending import (as_date, debt_text, gender_label, late_fee_rate,
                                         month_range)
from shelfmark.plans.reports import (DEFAULT_AS_OF, _genre_book_entries, author_holdings,
                                     genre_book_countries, loans_per_book, wealth_figure)
from shelfmark.sources.catalog import READING_MATERIAL_TYPE_ID, Tables


def book_country_names(t: Tables) -> DataFrame:
    """Distinct (country_name, book_id): books written by an author of that country name."""
    authors = t.authors.select("author_id", "country_id")
    countries = t.countries.select("country_id", "country_name")
    return (t.authorship.select("author_id", "book_id")
            .join(t.books.select("book_id"), "book_id")
            .join(authors, "author_id").join(countries, "country_id")
            .select("country_name", "book_id").distinct())


def reading_material_copies(t: Tables) -> DataFrame:
    """(instance_id, is_reading_material) for every copy."""
    books = t.books.select("book_id", (F.col("book_type_id") == READING_MATERIAL_TYPE_ID)
                           .alias("rm"))
    return (t.book_instances.select("instance_id", "book_id")
            .join(books, "book_id", "left")
            .select("instance_id", F.coalesce("rm", F.lit(False)).alias("is_reading_material")))


# --------------------------------------------------------------------------
SCIENCE_BOOK_MAIN_AUTHORS_SQL = """
SELECT b.title, b.publication_date,
       COALESCE(string_agg(a.surname || ', ' || left(a.author_name, 1) || '.', '; '
                ORDER BY a.surname || ', ' || left(a.author_name, 1) || '.'), '') AS authors
FROM books b
JOIN authorship au ON au.book_id = b.book_id AND upper(au.authorship_type) = 'MAIN AUTHOR'
JOIN authors a ON a.author_id = au.author_id
WHERE b.book_type_id IN (SELECT book_type_id FROM book_types WHERE type_name = 'Science Book')
GROUP BY b.title, b.publication_date
"""


def science_book_main_authors(t: Tables, genre: str = "Science Book") -> DataFrame:
    """Per (title, date) of a genre's books, only its main authors as 'Surname, I.'."""
    entry = F.concat(F.col("surname"), F.lit(", "), F.substring("author_name", 1, 1), F.lit("."))
    return _genre_book_entries(t, genre, entry,
                               F.upper("authorship_type") == F.lit("MAIN AUTHOR"))


# --------------------------------------------------------------------------
DECEMBER_BOOK_LOANS_EXACT_SQL = """
WITH lent AS (
  SELECT b.book_id, b.title, bl.loan_date FROM book_loans bl
  JOIN book_instances bi ON bi.instance_id = bl.instance_id
  JOIN books b ON b.book_id = bi.book_id
  WHERE bl.loan_date >= DATE '2023-12-01' AND bl.loan_date < DATE '2024-01-01')
SELECT book_id, title, loan_date FROM lent
UNION ALL
SELECT b.book_id, b.title, NULL::DATE FROM books b
WHERE NOT EXISTS (SELECT 1 FROM lent WHERE lent.book_id = b.book_id)
ORDER BY title
"""


def december_book_loans_exact(t: Tables, year: int = 2023, month: int = 12) -> DataFrame:
    """One row per loan of the month per book, and one NULL-date row per book without one."""
    start, end = month_range(year, month)
    books = t.books.select("book_id", "title")
    lent = (t.book_loans.filter((F.col("loan_date") >= start) & (F.col("loan_date") < end))
            .select("instance_id", "loan_date")
            .join(t.book_instances.select("instance_id", "book_id"), "instance_id")
            .join(books, "book_id")
            .select("book_id", "title", "loan_date"))
    idle = (books.join(lent.select("book_id").distinct(), "book_id", "left_anti")
            .select("book_id", "title", F.lit(None).cast("date").alias("loan_date")))
    return lent.unionByName(idle).orderBy("title")


# --------------------------------------------------------------------------
ART_BOOKS_BY_COUNTRY_AUTHORS_SQL = """
WITH art AS (
  SELECT c.country_name, COUNT(DISTINCT b.book_id) AS book_count
  FROM books b JOIN authorship au ON au.book_id = b.book_id
  JOIN authors a ON a.author_id = au.author_id
  JOIN countries c ON c.country_id = a.country_id
  WHERE b.book_type_id = (SELECT book_type_id FROM book_types WHERE type_name = 'Art Book')
  GROUP BY c.country_name),
people AS (
  SELECT c.country_name, COUNT(*) AS author_count FROM authors a
  JOIN countries c ON c.country_id = a.country_id GROUP BY c.country_name)
SELECT art.country_name, art.book_count, people.author_count
FROM art JOIN people ON people.country_name = art.country_name
ORDER BY author_count DESC, country_name
"""


def art_books_by_country_authors(t: Tables, genre: str = "Art Book") -> DataFrame:
    """Books of the genre per author country name, ordered by all of the name's authors."""
    books = (genre_book_countries(t, genre).groupBy("country_name")
             .agg(F.countDistinct("book_id").alias("book_count")))
    people = (t.authors.select("country_id")
              .join(t.countries.select("country_id", "country_name"), "country_id")
              .groupBy("country_name").agg(F.count(F.lit(1)).alias("author_count")))
    return (books.join(people, "country_name")
            .select("country_name", "book_count", "author_count")
            .orderBy(F.desc("author_count"), F.asc("country_name")))


# --------------------------------------------------------------------------
MEMBER_LATE_FEES_SQL = """
WITH rm AS (
  SELECT bi.instance_id, COALESCE(b.book_type_id = 1, FALSE) AS is_rm
  FROM book_instances bi LEFT JOIN books b ON b.book_id = bi.book_id),
fees AS (
  SELECT bl.user_id,
         SUM((DATE '2023-12-15' - bl.due_date) *
             CASE WHEN month(DATE '2023-12-15') BETWEEN 6 AND 9
                  THEN CASE WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 30 END
                  WHEN COALESCE(rm.is_rm, FALSE) THEN 50
                  WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 40 END) AS amount
  FROM book_loans bl LEFT JOIN rm ON rm.instance_id = bl.instance_id
  WHERE bl.due_date < DATE '2023-12-15'
  GROUP BY bl.user_id)
SELECT u.user_id, u.user_name, CAST(COALESCE(f.amount, 0) AS BIGINT) AS amount,
       CASE WHEN COALESCE(f.amount, 0) = 0 THEN 'ČISTO'
            ELSE CAST(CAST(f.amount AS BIGINT) AS VARCHAR) END AS debt
FROM users u LEFT JOIN fees f ON f.user_id = u.user_id
"""


def overdue_days_per_copy(t: Tables, as_of) -> DataFrame:
    """(user_id, instance_id, loans, days): overdue loans at ``as_of`` summed per member and copy."""
    day = as_date(as_of)
    return (t.book_loans.filter(F.col("due_date") < day)
            .groupBy("user_id", "instance_id")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum(F.datediff(day, F.col("due_date")).cast("long")).alias("days")))


def member_late_fees(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each member's late fees at ``as_of`` under the full tariff, genre included.

    Overdue days are summed per (member, copy) before the copy's genre is
    looked up, so the genre join sees one row per pair rather than per loan.
    """
    day = as_date(as_of)
    priced = (overdue_days_per_copy(t, as_of)
              .join(reading_material_copies(t), "instance_id", "left")
              .withColumn("fee", F.col("days") * late_fee_rate(day, F.col("is_reading_material"))))
    per_member = priced.groupBy("user_id").agg(F.sum("fee").alias("amount"))
    return (t.users.join(per_member, "user_id", "left")
            .select("user_id", "user_name",
                    F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))
            .withColumn("debt", debt_text("amount")))


# --------------------------------------------------------------------------
SECOND_BOOK_PER_COUNTRY_SQL = """
WITH pairs AS (
  SELECT DISTINCT c.country_name, b.book_id, b.title, b.publication_date
  FROM authorship au JOIN books b ON b.book_id = au.book_id
  JOIN authors a ON a.author_id = au.author_id
  JOIN countries c ON c.country_id = a.country_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_name
                               ORDER BY publication_date ASC NULLS LAST, book_id) AS rn
  FROM pairs)
SELECT country_name, title FROM ranked WHERE rn = 2
"""


def second_book_per_country(t: Tables, n: int = 2) -> DataFrame:
    """The n-th dated distinct book per author country name (ties: smaller book id)."""
    books = t.books.select("book_id", "title", "publication_date")
    w = Window.partitionBy("country_name").orderBy(F.asc_nulls_last("publication_date"),
                                                   "book_id")
    return (book_country_names(t).join(books, "book_id")
            .withColumn("place", F.row_number().over(w))
            .filter(F.col("place") == n)
            .select("country_name", "title"))


# --------------------------------------------------------------------------
AVG_LOANS_PER_COPY_BY_COUNTRY_SQL = """
WITH pairs AS (
  SELECT DISTINCT c.country_name, b.book_id
  FROM authorship au JOIN books b ON b.book_id = au.book_id
  JOIN authors a ON a.author_id = au.author_id
  JOIN countries c ON c.country_id = a.country_id),
copies AS (SELECT book_id, COUNT(*) AS n FROM book_instances GROUP BY book_id),
loans AS (SELECT bi.book_id, COUNT(*) AS n FROM book_loans bl
          JOIN book_instances bi ON bi.instance_id = bl.instance_id GROUP BY bi.book_id),
per_name AS (
  SELECT p.country_name, SUM(COALESCE(l.n, 0)) AS loans, SUM(COALESCE(c.n, 0)) AS copies
  FROM pairs p LEFT JOIN copies c ON c.book_id = p.book_id
  LEFT JOIN loans l ON l.book_id = p.book_id GROUP BY p.country_name)
SELECT n.country_name,
       CASE WHEN COALESCE(pn.copies, 0) = 0 THEN NULL
            ELSE CAST(pn.loans AS DOUBLE) / pn.copies END AS avg_loans
FROM (SELECT DISTINCT country_name FROM countries) n
LEFT JOIN per_name pn ON pn.country_name = n.country_name
"""


def avg_loans_per_copy_by_country(t: Tables) -> DataFrame:
    """Loans per copy over the books of each author country name; NULL without copies."""
    copies = (t.book_instances.filter(F.col("book_id").isNotNull())
              .groupBy("book_id").agg(F.count(F.lit(1)).alias("copies")))
    per_book = (t.books.select("book_id")
                .join(copies, "book_id", "left").join(loans_per_book(t), "book_id", "left"))
    per_name = (book_country_names(t).join(per_book, "book_id")
                .groupBy("country_name")
                .agg(F.sum(F.coalesce("loans", F.lit(0))).alias("loans"),
                     F.sum(F.coalesce("copies", F.lit(0))).alias("copies")))
    avg = F.try_divide(F.col("loans").cast("double"), F.when(F.col("copies") > 0, F.col("copies")))
    return (t.countries.select("country_name").distinct()
            .join(per_name, "country_name", "left")
            .select("country_name", avg.alias("avg_loans")))


# --------------------------------------------------------------------------
AUTHOR_COHORTS_SQL = """
WITH prolific AS (
  SELECT a.author_id, a.date_of_birth, a.gender_id FROM authors a
  JOIN genders g ON g.gender_id = a.gender_id
  WHERE a.date_of_birth IS NOT NULL
    AND (SELECT COUNT(DISTINCT b.book_id) FROM authorship au JOIN books b ON b.book_id = au.book_id
         WHERE au.author_id = a.author_id) > 5),
working AS (SELECT author_id, unnest(professions) AS profession FROM author_details)
SELECT w.profession, CAST(floor(year(p.date_of_birth) / 10) * 10 AS INTEGER) AS decade,
       CASE p.gender_id WHEN 1 THEN 'MUŠKI' WHEN 2 THEN 'ŽENSKI' WHEN 0 THEN 'NEPOZNATO'
            ELSE 'OSTALO' END AS gender,
       COUNT(DISTINCT p.author_id) AS author_count
FROM prolific p JOIN working w ON w.author_id = p.author_id
WHERE w.profession IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT p.author_id) >= 10
ORDER BY decade, profession, gender
"""


def author_cohorts(t: Tables, more_than_books: int = 5, min_authors: int = 10) -> DataFrame:
    """Prolific authors counted by profession, birth decade and gender.

    An author counts once under each profession. Groups under ``min_authors``
    are hidden. Ordered by decade.
    """
    prolific = (t.authorship.select("author_id", "book_id").distinct()
                .join(t.books.select("book_id"), "book_id")
                .groupBy("author_id").agg(F.count(F.lit(1)).alias("books"))
                .filter(F.col("books") > more_than_books).select("author_id"))
    authors = (t.authors.filter(F.col("date_of_birth").isNotNull())
               .join(t.genders.select("gender_id"), "gender_id", "left_semi")
               .join(prolific, "author_id", "left_semi")
               .select("author_id",
                       (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("decade"),
                       gender_label("gender_id").alias("gender")))
    working = (t.get("author_details")
               .select("author_id", F.explode(F.array_distinct("professions")).alias("profession"))
               .filter(F.col("profession").isNotNull()))
    return (authors.join(working, "author_id")
            .groupBy("profession", "decade", "gender")
            .agg(F.countDistinct("author_id").alias("author_count"))
            .filter(F.col("author_count") >= min_authors)
            .orderBy("decade", "profession", "gender"))


# --------------------------------------------------------------------------
RICHEST_AUTHORS_NUMERIC_SQL = """
WITH holdings AS (
  SELECT a.author_id, a.author_name || ' ' || a.surname AS author,
         COUNT(DISTINCT bi.instance_id) AS n
  FROM authors a JOIN authorship au ON au.author_id = a.author_id
  LEFT JOIN books b ON b.book_id = au.book_id
  LEFT JOIN book_instances bi ON bi.book_id = b.book_id
  GROUP BY a.author_id, a.author_name, a.surname)
SELECT author_id, author, CAST(round(sqrt(n), 2) AS DECIMAL(18,2)) AS wealth
FROM holdings ORDER BY wealth DESC, author_id LIMIT 10
"""


def richest_authors_numeric(t: Tables, k: int = 10) -> DataFrame:
    """Top k authors by √copies as a number, ties to the smaller author id."""
    return (author_holdings(t)
            .select("author_id", "author", wealth_figure(F.col("copies")).alias("wealth"))
            .orderBy(F.desc("wealth"), F.asc("author_id"))
            .limit(k))


DESCRIBED_FUNCS = {
    "science_book_main_authors": science_book_main_authors,
    "december_book_loans_exact": december_book_loans_exact,
    "art_books_by_country_authors": art_books_by_country_authors,
    "member_late_fees": member_late_fees,
    "second_book_per_country": second_book_per_country,
    "avg_loans_per_copy_by_country": avg_loans_per_copy_by_country,
    "author_cohorts": author_cohorts,
    "richest_authors_numeric": richest_authors_numeric,
}

DESCRIBED_SQLS = {
    "science_book_main_authors": SCIENCE_BOOK_MAIN_AUTHORS_SQL,
    "december_book_loans_exact": DECEMBER_BOOK_LOANS_EXACT_SQL,
    "art_books_by_country_authors": ART_BOOKS_BY_COUNTRY_AUTHORS_SQL,
    "member_late_fees": MEMBER_LATE_FEES_SQL,
    "second_book_per_country": SECOND_BOOK_PER_COUNTRY_SQL,
    "avg_loans_per_copy_by_country": AVG_LOANS_PER_COPY_BY_COUNTRY_SQL,
    "author_cohorts": AUTHOR_COHORTS_SQL,
    "richest_authors_numeric": RICHEST_AUTHORS_NUMERIC_SQL,
}
