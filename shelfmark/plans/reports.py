"""The fifteen lending reports, computing what their queries compute.

Each report is a function of a :class:`~shelfmark.sources.catalog.Tables`
bundle returning a lazy DataFrame. Literals of the original queries (the
genre, the month, the report date, k) are defaulted arguments. Beside each
report is an SQL statement of the same result over tables registered under
their own names, used by the tests as an independent statement of it.

Scale notes, common to all reports: the loan table is the only large input.
Loans are reduced (counted or de-duplicated per copy or per user) before they
meet the catalogue, so a join sees one row per copy, not one per loan, and
partial aggregation absorbs hot copies and the shared reading-room account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.functions.lending import (as_date, debt_text, full_name, gender_label,
                                         late_fee_rate, month_range)
from shelfmark.sources.catalog import Tables

DEFAULT_AS_OF = dt.date(2023, 12, 15)


def loans_per_copy(loans: DataFrame) -> DataFrame:
    """(instance_id, loans): loan rows per named copy, repeated rows counted again."""
    return (loans.filter(F.col("instance_id").isNotNull())
            .groupBy("instance_id").agg(F.count(F.lit(1)).alias("loans")))


def loans_per_book(t: Tables, loans: DataFrame | None = None) -> DataFrame:
    """(book_id, loans): loan rows whose copy belongs to the book."""
    per_copy = loans_per_copy(t.book_loans if loans is None else loans)
    copies = t.book_instances.select("instance_id", "book_id").filter(F.col("book_id").isNotNull())
    return (per_copy.join(copies, "instance_id")
            .groupBy("book_id").agg(F.sum("loans").alias("loans")))


def genre_ids(t: Tables, genre: str) -> DataFrame:
    """Ids of genre rows whose name equals ``genre`` exactly."""
    return t.book_types.filter(F.col("type_name") == F.lit(genre)).select("book_type_id")


# --------------------------------------------------------------------------
AUTHOR_PROFILES_SQL = """
SELECT a.author_id, a.author_name, a.surname,
       CASE a.gender_id WHEN 1 THEN 'MUŠKI' WHEN 2 THEN 'ŽENSKI' WHEN 0 THEN 'NEPOZNATO'
            ELSE 'OSTALO' END AS gender,
       c.country_name, CAST(c.average_salary AS DOUBLE) AS average_salary
FROM authors a
JOIN countries c ON c.country_id = a.country_id
JOIN genders g ON g.gender_id = a.gender_id
"""


def author_profiles(t: Tables) -> DataFrame:
    """Each author with a known country and gender: name, gender label, country and salary."""
    countries = t.countries.select("country_id", "country_name", "average_salary")
    genders = t.genders.select("gender_id")
    return (t.authors.join(countries, "country_id").join(genders, "gender_id")
            .select("author_id", "author_name", "surname",
                    gender_label("gender_id").alias("gender"),
                    "country_name", F.col("average_salary").cast("double").alias("average_salary")))


# --------------------------------------------------------------------------
SCIENCE_BOOK_AUTHORS_SQL = """
SELECT b.title, b.publication_date,
       COALESCE(string_agg(a.surname || ', ' || a.author_name || '.', '; '
                ORDER BY a.surname || ', ' || a.author_name || '.'), '') AS authors
FROM books b
JOIN authorship au ON au.book_id = b.book_id
JOIN authors a ON a.author_id = au.author_id
WHERE b.book_type_id IN (SELECT book_type_id FROM book_types WHERE type_name = 'Science Book')
GROUP BY b.title, b.publication_date
"""


def _genre_book_entries(t: Tables, genre: str, entry, role_filter=None) -> DataFrame:
    books = (t.books.join(genre_ids(t, genre), "book_type_id", "left_semi")
             .select("book_id", "title", "publication_date"))
    credits = t.authorship.select("book_id", "author_id", "authorship_type")
    if role_filter is not None:
        credits = credits.filter(role_filter)
    authors = t.authors.select("author_id", "author_name", "surname")
    rows = books.join(credits, "book_id").join(authors, "author_id")
    # Entries are sorted inside the cell so the text is reproducible; the
    # order is not otherwise meaningful.
    return (rows.groupBy("title", "publication_date")
            .agg(F.array_join(F.array_sort(F.collect_list(entry)), "; ").alias("authors")))


def science_book_authors(t: Tables, genre: str = "Science Book") -> DataFrame:
    """Per (title, date) of a genre's books, every credited author as 'Surname, Name.'."""
    entry = F.concat(F.col("surname"), F.lit(", "), F.col("author_name"), F.lit("."))
    return _genre_book_entries(t, genre, entry)


# --------------------------------------------------------------------------
DECEMBER_BOOK_LOANS_SQL = """
WITH m AS (
  SELECT instance_id, loan_date FROM book_loans
  WHERE loan_date >= DATE '2023-12-01' AND loan_date < DATE '2024-01-01'),
copy_state AS (
  SELECT bi.book_id, bi.instance_id,
         EXISTS (SELECT 1 FROM m WHERE m.instance_id = bi.instance_id) AS lent
  FROM book_instances bi WHERE bi.book_id IS NOT NULL)
SELECT DISTINCT b.book_id, b.title, m.loan_date
FROM books b JOIN book_instances bi ON bi.book_id = b.book_id
JOIN m ON m.instance_id = bi.instance_id
UNION ALL
SELECT b.book_id, b.title, NULL::DATE
FROM books b
WHERE NOT EXISTS (SELECT 1 FROM copy_state c WHERE c.book_id = b.book_id)
   OR EXISTS (SELECT 1 FROM copy_state c WHERE c.book_id = b.book_id AND NOT c.lent)
ORDER BY title
"""


def december_book_loans(t: Tables, year: int = 2023, month: int = 12) -> DataFrame:
    """Every book with the distinct dates its copies were lent in the month.

    A NULL-date row is added when the book has no copy or any of its copies
    had no loan in the month. Ordered by title.
    """
    start, end = month_range(year, month)
    month_loans = (t.book_loans.filter((F.col("loan_date") >= start) & (F.col("loan_date") < end))
                   .select("instance_id", "loan_date"))
    copies = t.book_instances.select("instance_id", "book_id").filter(F.col("book_id").isNotNull())
    lent_copies = month_loans.select("instance_id").distinct()
    copy_state = (copies.join(lent_copies.withColumn("lent", F.lit(True)), "instance_id", "left")
                  .groupBy("book_id")
                  .agg(F.bool_and(F.coalesce("lent", F.lit(False))).alias("all_lent")))
    books = t.books.select("book_id", "title")
    dated = (month_loans.distinct().join(copies, "instance_id")
             .select("book_id", "loan_date").distinct()
             .join(books, "book_id")
             .select("book_id", "title", "loan_date"))
    gaps = (books.join(copy_state, "book_id", "left")
            .filter(F.col("all_lent").isNull() | ~F.col("all_lent"))
            .select("book_id", "title", F.lit(None).cast("date").alias("loan_date")))
    return dated.unionByName(gaps).orderBy("title")


# --------------------------------------------------------------------------
TOP_LIBRARIES_BY_COPIES_SQL = """
SELECT l.library_name, COUNT(bi.instance_id) AS copy_count
FROM libraries l LEFT JOIN book_instances bi ON bi.library_id = l.library_id
GROUP BY l.library_name
ORDER BY copy_count DESC, l.library_name
LIMIT 3
"""


def top_libraries_by_copies(t: Tables, k: int = 3) -> DataFrame:
    """The k library names holding the most copies (branches sharing a name merge).

    Copies are counted per branch id before the join, so the join sees one row
    per branch. Ties at the k-th place are broken by name.
    """
    per_branch = (t.book_instances.filter(F.col("library_id").isNotNull())
                  .groupBy("library_id").agg(F.count(F.lit(1)).alias("n")))
    return (t.libraries.select("library_id", "library_name")
            .join(per_branch, "library_id", "left")
            .groupBy("library_name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("copy_count"))
            .orderBy(F.desc("copy_count"), F.asc("library_name"))
            .limit(k))


# --------------------------------------------------------------------------
READERS_PER_TITLE_SQL = """
SELECT b.title, COUNT(DISTINCT bl.user_id) AS reader_count
FROM book_loans bl
JOIN book_instances bi ON bi.instance_id = bl.instance_id
JOIN books b ON b.book_id = bi.book_id
GROUP BY b.title
ORDER BY reader_count DESC, b.title
"""


def title_readers(t: Tables) -> DataFrame:
    """(title, user_id) pairs reached by loan rows; user_id may be NULL."""
    pairs = t.book_loans.select("instance_id", "user_id").distinct()
    copies = t.book_instances.select("instance_id", "book_id")
    books = t.books.select("book_id", "title")
    return pairs.join(copies, "instance_id").join(books, "book_id").select("title", "user_id")


def readers_per_title(t: Tables) -> DataFrame:
    """Distinct borrowers per title, most read first."""
    return (title_readers(t).groupBy("title")
            .agg(F.countDistinct("user_id").alias("reader_count"))
            .orderBy(F.desc("reader_count"), F.asc("title")))


# --------------------------------------------------------------------------
ACTIVE_BORROWERS_SQL = """
SELECT DISTINCT u.user_name FROM users u
WHERE EXISTS (SELECT 1 FROM book_loans bl
              WHERE bl.user_id = u.user_id AND bl.due_date >= DATE '2023-12-15')
"""


def active_borrowers(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct names of members with a loan due on or after ``as_of``."""
    active = t.book_loans.filter(F.col("due_date") >= as_date(as_of)).select("user_id").distinct()
    return t.users.join(active, "user_id", "left_semi").select("user_name").distinct()


# --------------------------------------------------------------------------
AUTHORS_PUBLISHED_2019_2022_SQL = """
SELECT DISTINCT a.author_name || ' ' || a.surname AS author
FROM authors a
WHERE EXISTS (SELECT 1 FROM authorship au JOIN books b ON b.book_id = au.book_id
              WHERE au.author_id = a.author_id
                AND b.publication_date BETWEEN DATE '2019-01-01' AND DATE '2022-12-31')
"""


def authors_published_between(t: Tables, start="2019-01-01", end="2022-12-31") -> DataFrame:
    """Distinct full names of authors with a book published in [start, end]."""
    books = (t.books.filter(F.col("publication_date").between(as_date(start), as_date(end)))
             .select("book_id"))
    writers = t.authorship.select("author_id", "book_id").join(books, "book_id", "left_semi")
    return (t.authors.join(writers, "author_id", "left_semi")
            .select(full_name().alias("author")).distinct())


# --------------------------------------------------------------------------
ART_BOOKS_BY_COUNTRY_SQL = """
SELECT c.country_name, COUNT(DISTINCT b.book_id) AS book_count
FROM books b
JOIN authorship au ON au.book_id = b.book_id
JOIN authors a ON a.author_id = au.author_id
JOIN countries c ON c.country_id = a.country_id
WHERE b.book_type_id = (SELECT book_type_id FROM book_types WHERE type_name = 'Art Book')
GROUP BY c.country_name
ORDER BY COUNT(DISTINCT a.author_id) DESC, c.country_name
"""


def genre_book_countries(t: Tables, genre: str) -> DataFrame:
    """(country_name, book_id, author_id) for books of ``genre``.

    The genre id is a scalar subquery, so two genre rows with that name fail
    the job and none gives an empty result.
    """
    type_id = genre_ids(t, genre).scalar()
    books = t.books.filter(F.col("book_type_id") == type_id).select("book_id")
    authors = t.authors.select("author_id", "country_id")
    countries = t.countries.select("country_id", "country_name")
    return (t.authorship.select("author_id", "book_id").join(books, "book_id")
            .join(authors, "author_id").join(countries, "country_id")
            .select("country_name", "book_id", "author_id"))


def art_books_by_country(t: Tables, genre: str = "Art Book") -> DataFrame:
    """Distinct books of the genre per author country name, ordered by its distinct authors."""
    return (genre_book_countries(t, genre).groupBy("country_name")
            .agg(F.countDistinct("book_id").alias("book_count"),
                 F.countDistinct("author_id").alias("authors"))
            .orderBy(F.desc("authors"), F.asc("country_name"))
            .select("country_name", "book_count"))


# --------------------------------------------------------------------------
AUTHOR_GENRE_LOANS_SQL = """
WITH per_book AS (
  SELECT bi.book_id, COUNT(*) AS n FROM book_loans bl
  JOIN book_instances bi ON bi.instance_id = bl.instance_id GROUP BY bi.book_id)
SELECT a.author_id, a.author_name || ' ' || a.surname AS author, bt.type_name AS genre,
       CAST(SUM(COALESCE(pb.n, 0)) AS BIGINT) AS loan_count
FROM authorship au
JOIN authors a ON a.author_id = au.author_id
JOIN books b ON b.book_id = au.book_id
JOIN book_types bt ON bt.book_type_id = b.book_type_id
LEFT JOIN per_book pb ON pb.book_id = b.book_id
GROUP BY a.author_id, a.author_name, a.surname, bt.type_name
ORDER BY a.author_id, loan_count DESC, genre
"""


def author_genre_loans(t: Tables) -> DataFrame:
    """Loans of each author's books per genre the author wrote in, zeros included."""
    per_book = loans_per_book(t)
    books = t.books.select("book_id", "book_type_id")
    types = t.book_types.select("book_type_id", F.col("type_name").alias("genre"))
    authors = t.authors.select("author_id", full_name().alias("author"))
    return (t.authorship.select("author_id", "book_id")
            .join(authors, "author_id").join(books, "book_id").join(types, "book_type_id")
            .join(per_book, "book_id", "left")
            .groupBy("author_id", "author", "genre")
            .agg(F.coalesce(F.sum("loans"), F.lit(0)).cast("long").alias("loan_count"))
            .orderBy(F.asc("author_id"), F.desc("loan_count"), F.asc("genre")))


# --------------------------------------------------------------------------
MEMBER_DEBTS_BY_NAME_SQL = """
WITH rate AS (
  SELECT CASE WHEN month(DATE '2023-12-15') BETWEEN 6 AND 9
              THEN CASE WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 30 END
              ELSE CASE WHEN dayofweek(DATE '2023-12-15') IN (0, 6) THEN 20 ELSE 40 END
         END AS r),
fees AS (
  SELECT bl.user_id, SUM((DATE '2023-12-15' - bl.due_date) * (SELECT r FROM rate)) AS amount
  FROM book_loans bl
  JOIN book_instances bi ON bi.instance_id = bl.instance_id
  JOIN libraries l ON l.library_id = bi.library_id
  WHERE bl.due_date < DATE '2023-12-15'
  GROUP BY bl.user_id)
SELECT u.user_name,
       CASE WHEN COALESCE(SUM(f.amount), 0) = 0 THEN 'ČISTO'
            ELSE CAST(CAST(SUM(f.amount) AS BIGINT) AS VARCHAR) END AS debt
FROM users u LEFT JOIN fees f ON f.user_id = u.user_id
GROUP BY u.user_name
ORDER BY u.user_name
"""


def member_debts_by_name(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Late fees per member name at ``as_of``, priced at that date's genre-blind rate.

    Only loans whose copy sits in a known branch add to the sum. Fees are
    summed per member id first, then merged per name.
    """
    day = as_date(as_of)
    rate = late_fee_rate(day, None)
    copies = (t.book_instances.select("instance_id", "library_id")
              .join(t.libraries.select("library_id"), "library_id", "left_semi")
              .select("instance_id"))
    fees = (t.book_loans.filter(F.col("due_date") < day)
            .join(copies, "instance_id", "left_semi")
            .groupBy("user_id")
            .agg(F.sum(F.datediff(day, F.col("due_date")).cast("long") * rate).alias("amount")))
    return (t.users.join(fees, "user_id", "left")
            .groupBy("user_name").agg(F.sum("amount").alias("amount"))
            .select("user_name", debt_text("amount").alias("debt"))
            .orderBy("user_name"))


# --------------------------------------------------------------------------
FIRST_BOOK_PER_AUTHOR_SQL = """
WITH dated AS (
  SELECT au.author_id, b.title, b.publication_date FROM authorship au
  JOIN books b ON b.book_id = au.book_id),
first AS (SELECT author_id, MIN(publication_date) AS d FROM dated GROUP BY author_id)
SELECT d.author_id, a.author_name || ' ' || a.surname AS author, d.title
FROM dated d JOIN first f ON f.author_id = d.author_id AND f.d = d.publication_date
JOIN authors a ON a.author_id = d.author_id
ORDER BY d.author_id, d.title
"""


def first_book_per_author(t: Tables) -> DataFrame:
    """Each author's earliest-dated books, every tie kept.

    The earliest date is a per-author minimum joined back, rather than a
    window, so a prolific author's rows are pre-aggregated map-side.
    """
    dated = (t.authorship.select("author_id", "book_id")
             .join(t.books.select("book_id", "title", "publication_date"), "book_id"))
    first = dated.groupBy("author_id").agg(F.min("publication_date").alias("publication_date"))
    authors = t.authors.select("author_id", full_name().alias("author"))
    return (dated.join(first, ["author_id", "publication_date"])
            .join(authors, "author_id")
            .select("author_id", "author", "title")
            .orderBy("author_id", "title"))


# --------------------------------------------------------------------------
SECOND_BOOK_PER_AUTHOR_SQL = """
WITH ranked AS (
  SELECT a.author_id, c.country_name, b.title,
         row_number() OVER (PARTITION BY a.author_id
                            ORDER BY b.publication_date ASC NULLS LAST, b.book_id,
                                     au.authorship_id) AS rn
  FROM authors a JOIN countries c ON c.country_id = a.country_id
  JOIN authorship au ON au.author_id = a.author_id
  JOIN books b ON b.book_id = au.book_id)
SELECT author_id, country_name, title FROM ranked WHERE rn = 2 ORDER BY author_id
"""


def second_book_per_author(t: Tables, n: int = 2) -> DataFrame:
    """The n-th dated authorship row of each author with a known country.

    Dates ascend with NULLs last; ties go to the smaller book id, then the
    smaller authorship id. ``row_number() == n`` lets Spark cut each author's
    rows to n per task before the shuffle.
    """
    rows = (t.authors.select("author_id", "country_id")
            .join(t.countries.select("country_id", "country_name"), "country_id")
            .join(t.authorship.select("authorship_id", "author_id", "book_id"), "author_id")
            .join(t.books.select("book_id", "title", "publication_date"), "book_id"))
    w = Window.partitionBy("author_id").orderBy(F.asc_nulls_last("publication_date"),
                                                "book_id", "authorship_id")
    return (rows.withColumn("place", F.row_number().over(w))
            .filter(F.col("place") == n)
            .select("author_id", "country_name", "title")
            .orderBy("author_id"))


# --------------------------------------------------------------------------
TITLES_WITH_ACTIVE_LOANS_SQL = """
SELECT b.title, COUNT(*) AS active_loans
FROM book_loans bl
JOIN book_instances bi ON bi.instance_id = bl.instance_id
JOIN books b ON b.book_id = bi.book_id
WHERE bl.due_date >= DATE '2023-12-15'
GROUP BY b.title HAVING COUNT(*) >= 10
ORDER BY active_loans DESC, b.title
"""


def titles_with_active_loans(t: Tables, as_of=DEFAULT_AS_OF, min_loans: int = 10) -> DataFrame:
    """Titles with at least ``min_loans`` loans due on or after ``as_of``."""
    active = t.book_loans.filter(F.col("due_date") >= as_date(as_of))
    per_copy = loans_per_copy(active)
    copies = t.book_instances.select("instance_id", "book_id")
    books = t.books.select("book_id", "title")
    return (per_copy.join(copies, "instance_id").join(books, "book_id")
            .groupBy("title").agg(F.sum("loans").cast("long").alias("active_loans"))
            .filter(F.col("active_loans") >= min_loans)
            .orderBy(F.desc("active_loans"), F.asc("title")))


# --------------------------------------------------------------------------
AVG_LOANS_BY_COUNTRY_SQL = """
WITH per_book AS (
  SELECT b.book_id, (SELECT COUNT(*) FROM book_loans bl JOIN book_instances bi
                      ON bi.instance_id = bl.instance_id WHERE bi.book_id = b.book_id) AS n
  FROM books b)
SELECT c.country_name, (SELECT AVG(n) FROM per_book) AS avg_loans
FROM (SELECT DISTINCT country_name FROM countries) c
ORDER BY avg_loans DESC, c.country_name
"""


def avg_loans_by_country(t: Tables) -> DataFrame:
    """The global mean of loans per book (zero included), repeated for every country name.

    The mean is one scalar subquery (total loans reaching a book over the
    number of books); no country-sized join or cross product is built.
    """
    total = (loans_per_book(t).join(t.books.select("book_id"), "book_id", "left_semi")
             .agg(F.coalesce(F.sum("loans"), F.lit(0)).cast("double")).scalar())
    n_books = t.books.agg(F.count(F.lit(1))).scalar()
    mean = total / F.when(n_books > 0, n_books)
    return (t.countries.select("country_name").distinct()
            .withColumn("avg_loans", mean)
            .orderBy(F.desc_nulls_last("avg_loans"), F.asc("country_name")))


# --------------------------------------------------------------------------
RICHEST_AUTHORS_SQL = """
WITH holdings AS (
  SELECT a.author_id, a.author_name || ' ' || a.surname AS author,
         COUNT(DISTINCT bi.instance_id) AS n
  FROM authors a JOIN authorship au ON au.author_id = a.author_id
  LEFT JOIN books b ON b.book_id = au.book_id
  LEFT JOIN book_instances bi ON bi.book_id = b.book_id
  GROUP BY a.author_id, a.author_name, a.surname)
SELECT author, '€' || CAST(CAST(round(sqrt(n), 2) AS DECIMAL(18,2)) AS VARCHAR) AS wealth
FROM holdings
ORDER BY wealth DESC, author_id
LIMIT 10
"""


def author_holdings(t: Tables) -> DataFrame:
    """(author_id, author, copies): distinct copies of the books each credited author wrote.

    Authors with authorship rows but no copies get 0. Copies are counted per
    book first, and an author's distinct copies are the sum over the author's
    distinct books (a copy belongs to exactly one book).
    """
    per_book = (t.book_instances.filter(F.col("book_id").isNotNull())
                .groupBy("book_id").agg(F.count(F.lit(1)).alias("copies")))
    books = t.books.select("book_id").join(per_book, "book_id", "left")
    credited = t.authorship.select("author_id", "book_id").filter(F.col("author_id").isNotNull())
    authored = credited.join(books, "book_id", "left").select("author_id", "book_id", "copies")
    per_author = (authored.dropDuplicates(["author_id", "book_id"])
                  .groupBy("author_id")
                  .agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("copies")))
    authors = t.authors.select("author_id", full_name().alias("author"))
    return authors.join(per_author, "author_id")


def wealth_figure(copies) -> F.Column:
    """√copies rounded half away from zero to two decimals."""
    return F.sqrt(copies.cast("double")).cast("decimal(18,2)")


def richest_authors(t: Tables, k: int = 10) -> DataFrame:
    """Top k authors by '€' + √copies, ranked as text (so '€9.00' beats '€10.00')."""
    wealth = F.concat(F.lit("€"), wealth_figure(F.col("copies")).cast("string"))
    return (author_holdings(t).select("author_id", "author", wealth.alias("wealth"))
            .orderBy(F.desc("wealth"), F.asc("author_id"))
            .limit(k)
            .select("author", "wealth"))


AS_WRITTEN = {
    "author_profiles": author_profiles,
    "science_book_authors": science_book_authors,
    "december_book_loans": december_book_loans,
    "top_libraries_by_copies": top_libraries_by_copies,
    "readers_per_title": readers_per_title,
    "active_borrowers": active_borrowers,
    "authors_published_2019_2022": authors_published_between,
    "art_books_by_country": art_books_by_country,
    "author_genre_loans": author_genre_loans,
    "member_debts_by_name": member_debts_by_name,
    "first_book_per_author": first_book_per_author,
    "second_book_per_author": second_book_per_author,
    "titles_with_active_loans": titles_with_active_loans,
    "avg_loans_by_country": avg_loans_by_country,
    "richest_authors": richest_authors,
}

AS_WRITTEN_SQL = {
    "author_profiles": AUTHOR_PROFILES_SQL,
    "science_book_authors": SCIENCE_BOOK_AUTHORS_SQL,
    "december_book_loans": DECEMBER_BOOK_LOANS_SQL,
    "top_libraries_by_copies": TOP_LIBRARIES_BY_COPIES_SQL,
    "readers_per_title": READERS_PER_TITLE_SQL,
    "active_borrowers": ACTIVE_BORROWERS_SQL,
    "authors_published_2019_2022": AUTHORS_PUBLISHED_2019_2022_SQL,
    "art_books_by_country": ART_BOOKS_BY_COUNTRY_SQL,
    "author_genre_loans": AUTHOR_GENRE_LOANS_SQL,
    "member_debts_by_name": MEMBER_DEBTS_BY_NAME_SQL,
    "first_book_per_author": FIRST_BOOK_PER_AUTHOR_SQL,
    "second_book_per_author": SECOND_BOOK_PER_AUTHOR_SQL,
    "titles_with_active_loans": TITLES_WITH_ACTIVE_LOANS_SQL,
    "avg_loans_by_country": AVG_LOANS_BY_COUNTRY_SQL,
    "richest_authors": RICHEST_AUTHORS_SQL,
}
