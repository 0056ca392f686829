"""Word search over the catalogue's titles and author names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.sources.catalog import Tables

CATALOGUE_WORDS_SQL = r"""
WITH texts AS (
  SELECT book_id, title AS text, TRUE AS of_title FROM books
  UNION ALL
  SELECT b.book_id, unnest([a.author_name, a.surname]), FALSE
  FROM books b JOIN authorship s ON s.book_id = b.book_id JOIN authors a ON a.author_id = s.author_id),
words AS (SELECT unnest(regexp_extract_all(lower(strip_accents(text)), '[\p{L}\p{Nd}]+')) AS word, book_id, of_title
          FROM texts)
SELECT word, book_id, bool_or(of_title) AS in_title, bool_or(NOT of_title) AS in_author
FROM words GROUP BY word, book_id
"""


@F.pandas_udf(T.StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD")


def search_words(text: Column | str) -> Column:
    """Runs of letters and digits, lower-cased and without accents; NULL for a NULL text.

    Spark has no function for Unicode decomposition, so that step alone runs in
    Python, on Arrow batches.
    """
    plain = F.regexp_replace(F.lower(_decomposed(text)), r"\p{M}", "")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def catalogue_words(t: Tables) -> DataFrame:
    """(word, book_id, in_title, in_author), once for each word of a book's title and its authors' names.

    Names are split once per author, before they meet the author's books.
    """
    titles = t.books.select(F.explode(search_words("title")).alias("word"), "book_id",
                            F.lit(True).alias("in_title"), F.lit(False).alias("in_author"))
    # No word spans both names: the line break separates them.
    names = t.authors.select("author_id", F.explode(F.array_distinct(search_words(
        F.concat_ws("\n", "author_name", "surname")))).alias("word"))
    credits = (t.authorship.select("author_id", "book_id")
               .join(t.books.select("book_id"), "book_id", "left_semi"))
    named = (names.join(credits, "author_id")
             .select("word", "book_id", F.lit(False).alias("in_title"), F.lit(True).alias("in_author")))
    return (titles.unionByName(named).groupBy("word", "book_id")
            .agg(F.bool_or("in_title").alias("in_title"), F.bool_or("in_author").alias("in_author")))


def write_search_index(t: Tables, output: str) -> DataFrame:
    """Write the word index to ``output``, in word order, and return it.

    Each file and row group holds a range of words, so a search reads only
    those that can hold its own.
    """
    index = catalogue_words(t)
    (index.repartitionByRange("word", "book_id").sortWithinPartitions("word", "book_id")
     .write.parquet(output))
    return t.spark.read.schema(index.schema).parquet(output)


def search_catalogue(spark: SparkSession, index: str, text: str) -> DataFrame:
    """Ids of the books that have every word of ``text`` in their title or authors' names.

    A text without words finds nothing.
    """
    asked = spark.createDataFrame([(text,)], "text string").select(F.explode(search_words("text")).alias("word"))
    words = [r.word for r in asked.distinct().collect()]
    return (spark.read.parquet(index).filter(F.col("word").isin(words))
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("found"))
            .filter(F.col("found") == len(words)).select("book_id"))


SEARCH_FUNCS = {"catalogue_words": catalogue_words}
SEARCH_SQLS = {"catalogue_words": CATALOGUE_WORDS_SQL}
