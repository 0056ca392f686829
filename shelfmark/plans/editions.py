"""Editions: books rows that are one work under several dates or ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.sources.catalog import Tables

GROUP_EDITIONS_SQL = r"""
WITH RECURSIVE titled AS (
  SELECT book_id, lower(trim(regexp_replace(title,
    '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS title
  FROM books),
credits AS (SELECT DISTINCT t.book_id, t.title, a.author_id FROM titled t JOIN authorship a ON a.book_id = t.book_id),
links AS (SELECT DISTINCT x.book_id AS a, y.book_id AS b
          FROM credits x JOIN credits y ON y.title = x.title AND y.author_id = x.author_id),
reached AS (SELECT book_id, book_id AS other FROM books
            UNION SELECT r.book_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT book_id, MIN(other) AS work_id FROM reached GROUP BY book_id
"""


def comparable_title(title: Column | str) -> Column:
    """Lower-cased, with one space for each run of Unicode white space and none at either end."""
    return F.lower(F.btrim(F.regexp_replace(title, r"(?U)\s+", " ")))


def group_editions(t: Tables) -> DataFrame:
    """(book_id, work_id): books of one title that share authors, directly or through other editions.

    A work is named for its smallest book id. Books of a title and author are
    linked to the first of them, never paired with each other. A book without
    a title or an author is a work of its own.
    """
    credits = (t.books.select("book_id", comparable_title("title").alias("title"))
               .join(t.authorship.select("book_id", "author_id"), "book_id")
               .filter(F.col("title").isNotNull() & F.col("author_id").isNotNull()))
    shared = (credits.groupBy("title", "author_id")
              .agg(F.min("book_id").alias("first"), F.max("book_id").alias("last"))
              .filter(F.col("first") < F.col("last")))
    links = credits.join(shared, ["title", "author_id"]).select(F.col("book_id").alias("a"), F.col("first").alias("b"))
    works = connected_components(links).select(F.col("node").alias("book_id"), "component")
    return (t.books.select("book_id").join(works, "book_id", "left")
            .select("book_id", F.coalesce("component", "book_id").alias("work_id")))


EDITION_FUNCS = {"group_editions": group_editions}
EDITION_SQLS = {"group_editions": GROUP_EDITIONS_SQL}
