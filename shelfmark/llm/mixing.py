"""Mix the sources of a corpus to target weights by repeating and thinning documents.

Sizes are added up per source, each source gets a target, and the ratio of the
two is its repetition rate. A document is then taken floor(rate) times, plus
once more if a hash of its id falls below the fraction of the rate.

Defined cases: a null text has size 0; null is a source of its own and comes
last; a source without words has target 0 and gives nothing; equal rows get
equal decisions; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfmark.llm.common import materialised, read, small_side, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

# Hash seeds tried per source; the one whose draw lands nearest to the target is used.
SEEDS = 16


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of sources (source, source_size): shares by weight, capped at a multiple of the size.

    Sources take the weights in turn, in code-point order. What a cap cuts off
    goes to the others by weight: every source gets min(cap, level * weight)
    with one common level, found by filling the sources in order of
    cap / weight. The table has one row per source, so ordering it whole is cheap.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1,
                  F.lit(len(weights)))
    full_at = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level_here", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("level_here") <= F.col("full_at"),
                                              F.col("level_here"))).over(every))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"),
                            F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")))


def _copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 53)) / float(1 << 53)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def source_rates(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_size, target, repetition rate and hash seed.

    docs has doc_id, source and size. Both passes add up per source inside the
    tasks before they shuffle, so a source with most of the rows costs no more.
    """
    targets = materialised(source_targets(
        docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0)))
    drawn = (_with_source(docs.select("doc_id", "source", "size"), targets)
             .groupBy("source", "source_size", "target", "rate")
             .agg(*[F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("rate"), F.lit(k))).alias(f"taken_{k}")
                    for k in range(SEEDS)]))
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"),
                                F.lit(k).alias("seed")) for k in range(SEEDS)])
    return materialised(drawn.select("source", "source_size", "target", "rate",
                                     F.array_min(misses)["seed"].alias("seed")))


def _with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "source_")
    return docs.join(small_side(sources), F.col("source").eqNullSafe(F.col("source_"))).drop("source_")


def mix_plan(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """docs (doc_id, source, size, further columns) with source_size, target and copies."""
    rates = source_rates(docs, weights, max_repeats)
    return (_with_source(docs, rates)
            .withColumn("copies", _copies(F.col("doc_id"), F.col("rate"), F.col("seed")))
            .drop("rate", "seed"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of docs."""
    packed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                         F.struct("*").alias("document"))
    return (mix_plan(packed, weights, max_repeats)
            .where("copies > 0")
            .select(F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document"))
            .select("document.*"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_plan(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
