"""Approximate dashboards over the full loan history.

Distinct borrowers are estimated with mergeable HyperLogLog sketches: the
loan table is folded into one sketch per copy (and month) map-side, only
those sketches cross the join with the catalogue, and they are merged per
title or branch. Quantiles use Spark's mergeable quantile summaries. Each
stays a bounded-size partial aggregate however hot a copy or member is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.catalog import Tables

# log2 of the sketch register count: relative standard error ~1.04 / sqrt(2**12) = 1.6%.
SKETCH_LG_K = 12
# Rank accuracy of approximate percentiles: error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_readers_per_title(t: Tables) -> DataFrame:
    """Estimated distinct borrowers per title, for titles reached by any loan row."""
    per_copy = (t.book_loans.filter(F.col("instance_id").isNotNull())
                .groupBy("instance_id")
                .agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch")))
    copies = t.book_instances.select("instance_id", "book_id")
    books = t.books.select("book_id", "title")
    return (per_copy.join(copies, "instance_id").join(books, "book_id")
            .groupBy("title")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("reader_count")))


def approx_loan_length_quantiles(t: Tables) -> DataFrame:
    """Per genre: exact loan count and approximate median and 90th percentile length in days."""
    genres = (t.books.select("book_id", "book_type_id")
              .join(t.book_types.select("book_type_id"), "book_type_id", "left_semi"))
    copies = t.book_instances.select("instance_id", "book_id").join(genres, "book_id")
    lengths = (t.book_loans
               .filter(F.col("loan_date").isNotNull() & F.col("due_date").isNotNull())
               .select("instance_id", F.datediff("due_date", "loan_date").alias("length_days"))
               .join(copies.select("instance_id", "book_type_id"), "instance_id"))
    q = F.percentile_approx("length_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (lengths.groupBy("book_type_id")
            .agg(F.count(F.lit(1)).alias("loans"), q.alias("q"))
            .select("book_type_id", "loans", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def approx_monthly_borrowers_per_library(t: Tables) -> DataFrame:
    """Per branch and month: exact loan count and estimated distinct borrowers."""
    per_copy = (t.book_loans.filter(F.col("instance_id").isNotNull())
                .groupBy("instance_id", F.trunc("loan_date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("loans"),
                     F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch")))
    copies = (t.book_instances.select("instance_id", "library_id")
              .join(t.libraries.select("library_id"), "library_id", "left_semi"))
    return (per_copy.join(copies, "instance_id")
            .groupBy("library_id", "month")
            .agg(F.sum("loans").cast("long").alias("loans"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("borrowers")))


ESTIMATE_FUNCS = {
    "approx_readers_per_title": approx_readers_per_title,
    "approx_loan_length_quantiles": approx_loan_length_quantiles,
    "approx_monthly_borrowers_per_library": approx_monthly_borrowers_per_library,
}
