"""Tell how the word use of each source departs from its language as a whole and from other sources.

A source's share of a term is smoothed, so that a term it lacks has a small one.
Sources of a language are compared by the sum of the differences of all shares,
and each source gets the terms that it uses most above its language.

For those terms no difference is worked out term by term. Terms that occur
equally often in the source and equally often in the language have the same
one, so they form a cell, and cells are ranked by their difference. Only the
terms of the cells that can still be among the first are looked up.

Defined cases: null texts, languages and sources are read as empty; equal rows
count each; a source without terms is compared like any other, with counts of
0; in a language without common terms all differences of sources are 0. All
arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfmark.llm.common import materialised, read, small_side
from shelfmark.llm.words import Words, slices, split_words

# A term counts from so many documents of its language.
LEAST_DOCUMENTS = 30

# What is added to every count, and what all shares of a source add up to, about.
SMOOTHING = 5
WHOLE = 1_000_000_000

TOP_TERMS = 50

# Shares, of all terms and sources, that one task compares at a time.
BLOCK_SHARES = 2_000_000

# DuckDB: the same report over a view named documents.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
occurrences AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences
    GROUP BY lang, term HAVING count(DISTINCT row) >= 30),
languages AS (
    SELECT lang, count(term) AS v, coalesce(sum(lang_count), 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang FROM texts) LEFT JOIN kept USING (lang) GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS c FROM occurrences JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
    SELECT lang, source, coalesce(sum(c), 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN counts USING (lang, source) GROUP BY lang, source),
shares AS (
    SELECT s.lang, s.source, k.term, coalesce(c.c, 0) AS c,
           1 + 1000000000::HUGEINT * (coalesce(c.c, 0) + 5) // (s.n + 5 * l.v) AS p,
           1 + 1000000000::HUGEINT * (k.lang_count + 5) // (l.n + 5 * l.v) AS q
    FROM sources s JOIN languages l USING (lang) JOIN kept k USING (lang)
    LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
differences AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN differences d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE c > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""


def _terms(words: Words) -> pa.Array:
    """The words of a block, which consist of letters only, as strings."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    letters = words.data[np.cumsum(inside[:-1]).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    return pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(letters))


def count_terms(docs: DataFrame) -> DataFrame:
    """docs (lang, source, text), without nulls, as (lang, source, term, n, docs).

    n are occurrences, docs documents with the term. Tasks add up what they can before it is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            names = [batch[name].dictionary_encode() for name in ("lang", "source")]
            lang, source = (name.indices.to_numpy().astype(np.int64) for name in names)
            for words in split_words(batch["text"], letters_only=True, lower=True):
                if not len(words.starts):
                    continue
                terms = _terms(words).dictionary_encode()
                size = len(terms.dictionary)
                text = np.repeat(np.arange(len(words.first) - 1), words.counts())
                held, times = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
                row = words.first_row + held // size
                group = (lang[row] * len(names[1].dictionary) + source[row]) * size + held % size
                cells, cell = np.unique(group, return_inverse=True)
                of = cells // size
                yield pa.RecordBatch.from_arrays(
                    [names[0].dictionary.take(pa.array(of // len(names[1].dictionary))),
                     names[1].dictionary.take(pa.array(of % len(names[1].dictionary))),
                     terms.dictionary.take(pa.array(cells % size)).cast(pa.string()),
                     pa.array(np.bincount(cell, times).astype(np.int64)), pa.array(np.bincount(cell))],
                    ["lang", "source", "term", "n", "docs"])

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    wide = lambda number: number.cast("decimal(20,0)")
    return 1 + F.call_function("div", wide(count + SMOOTHING) * F.lit(WHOLE).cast("decimal(10,0)"),
                               wide(total + SMOOTHING * terms))


def common_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """counts of terms in at least so many documents of their language, with lang_n, the count there.

    first marks one row of each term.
    """
    everywhere = Window.partitionBy("lang", "term")
    return (counts.select("*", F.sum("docs").over(everywhere).alias("lang_docs"), F.sum("n").over(everywhere).alias("lang_n"),
                          (F.min("source").over(everywhere) == F.col("source")).alias("first"))
            .where(F.col("lang_docs") >= least_documents).select("lang", "source", "term", "n", "lang_n", "first"))


def _totals(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per source of a language: its number in it, sources, terms, lang_total, total and none, its share of a term it lacks."""
    in_language = Window.partitionBy("lang")
    sums = (kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum(F.col("first").cast("long")).alias("terms")))
    numbers = (groups.join(sums, ["lang", "source"], "left").fillna(0, ["total", "terms"])
               .select("lang", "source", "total", F.sum("terms").over(in_language).alias("terms"),
                       F.sum("total").over(in_language).alias("lang_total"), F.count("*").over(in_language).alias("sources"),
                       (F.row_number().over(in_language.orderBy("source")) - 1).alias("number")))
    return numbers.withColumn("none", F.when(F.col("terms") > 0, smoothed_share(F.lit(0), F.col("total"), F.col("terms"))))


def outstanding_terms(kept: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """(lang, source, item, value, rank): terms that a source uses above its language, by how much."""
    source = ["lang", "source"]
    share = smoothed_share(F.col("n"), F.col("total"), F.col("terms"))
    usual = smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = materialised(kept.groupBy(*source, "n", "lang_n").agg(F.count("*").alias("held")).join(small_side(totals), source)
                         .select(*source, "n", "lang_n", "held", (share - usual).alias("value")).where("value > 0"))
    by_value = Window.partitionBy(*source).orderBy(F.desc("value"))
    # Every value has a term at least, so only the first ones matter; then their terms are added up.
    values = (cells.groupBy(*source, "value").agg(F.sum("held").alias("held"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= most)
              .withColumn("before", F.sum("held").over(by_value) - F.col("held")).where(F.col("before") < most))
    first = materialised(cells.join(values.select(*source, "value"), [*source, "value"]).drop("held"))
    rank = F.row_number().over(Window.partitionBy(*source).orderBy(F.desc("value"), "item"))
    return (kept.join(small_side(first), [*source, "n", "lang_n"]).select(*source, F.col("term").alias("item"), "value")
            .withColumn("rank", rank).where(F.col("rank") <= most))


def _differences(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of differences between all sources of a language, over one block of its terms."""
    sources = sources.sort_by("number")
    size = len(sources)
    total = np.zeros((size, size), np.int64)
    if len(cells):
        term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        shares = np.repeat(sources["none"].to_numpy()[:, None], term.max() + 1, axis=1)
        shares[cells["number"].to_numpy(), term] = cells["share"].to_numpy()
        for row in range(size):
            total[row] = np.abs(shares - shares[row]).sum(1)
    a, b = np.nonzero(~np.eye(size, dtype=bool))
    names = sources["source"]
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(a)), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": total[a, b]})


def source_distances(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, source, item, value): for each two sources of a language the sum of all differences of their shares."""
    blocks = F.floor(F.col("terms") * F.col("sources") / BLOCK_SHARES) + 1
    totals = totals.withColumn("blocks", blocks)
    cells = (kept.join(small_side(totals), ["lang", "source"])
             .select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "term", "number",
                     smoothed_share(F.col("n"), F.col("total"), F.col("terms")).alias("share")))
    sources = totals.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                            "source", "number", "none")
    sources = sources.toDF(*sources.columns)    # columns of their own, since cells come from totals too
    return (cells.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
            .applyInArrow(_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """docs (lang, source, text) as lang, source, part, item, value and rank.

    Part ``pair`` ranks the other sources of the language by their distance from the
    source, part ``term`` the terms that the source uses more than its language.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = materialised(common_terms(count_terms(docs), least_documents))
    totals = materialised(_totals(docs.select("lang", "source").distinct(), kept))
    by_distance = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = source_distances(kept, totals).withColumn("rank", by_distance)
    part = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.col("rank").cast("int").alias("rank"))
    return part(pairs, "pair").union(part(outstanding_terms(kept, totals, top_terms), "term"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return divergence(read(spark, sf_dir, "documents"))
