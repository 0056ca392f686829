"""Link documents whose sets of word shingles are similar, and group linked documents.

The join is exact. Two sets with a Jaccard similarity of at least t share a
token among the first |x| - ceil(t |x|) + 1 of each, whatever order all tokens
are put in. That prefix filter is used under several orders, and a pair has to
pass it under each of them before its sets are compared:

1. Tokens of one document only come first. A document whose prefix holds
   nothing else has no partner and leaves (`possible_partners`). This needs the
   number of tokens that a document shares with any other, no pairs.
2. Rare tokens come first, by their exact frequency among the documents left.
   Pairs are formed here.
3. Tokens in ascending, and 4. in descending order of their hashes.

Groups of many copies never become all pairs. Equal sets are one class. Each
class is first compared with the most typical class of each of its tokens;
after the components of those links are known, only classes of different
components that share a token are still compared.

Defined cases: null and empty texts have no shingle and link with nothing; a
text of fewer words than a shingle has one, its whole word sequence; equal
rows are one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shelfmark.llm.common import materialised, read, small_side
from shelfmark.llm.repeats import repeated_tokens
from shelfmark.llm.words import mix, window_hashes, words_of
from shelfmark.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 75     # per cent of the union

# A word and its space take about so many bytes.
WORD_BYTES = 7


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, set sizes, tokens) for blocks of texts; a text's tokens are distinct and ascending."""
    for words in words_of(texts, lower=True):
        hashes = words.hashes()
        windows = window_hashes(hashes, size)
        sets = [np.unique(windows[a:b - size + 1]) if b - a >= size else window_hashes(hashes[a:b], b - a)[:b - a]
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
        yield words.first_row, np.array([len(s) for s in sets], np.int64), np.concatenate(sets)


def set_keys(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, low, high) of docs (doc_id, text); equal sets have equal low and high."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, tokens in shingle_sets(batch["text"], size):
                ends = np.concatenate([[0], np.cumsum(sizes)])
                keys = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(salt)))])
                    keys.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes), *keys],
                    ["doc_id", "n_shingles", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, low long, high long")


def _long_enough(shared: Column, sizes: Column, similarity: int) -> Column:
    """Whether sets whose sizes add up to sizes reach the similarity with so many common tokens."""
    return shared * (100 + similarity) >= sizes * similarity


def possible_partners(docs: DataFrame, classes: DataFrame, size: int, similarity: int) -> DataFrame:
    """(node, n, tokens) of each class whose prefix, tokens of one document first, holds a shared token."""
    shared = repeated_tokens(docs, lambda texts: shingle_sets(texts, size), WORD_BYTES, keep_tokens=False)
    left = materialised(
        shared.groupBy("doc_id").agg(F.sum("shared").alias("shared")).join(classes.withColumnRenamed("node", "doc_id"), "doc_id")
        .where(F.col("shared") * 100 >= F.col("n_shingles") * similarity).select("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, tokens in shingle_sets(batch["text"], size):
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes),
                     pa.ListArray.from_arrays(ends, pa.array(tokens.view(np.int64)))], ["node", "n", "tokens"])

    return materialised(docs.select("doc_id", "text").join(small_side(left), "doc_id", "left_semi")
                        .mapInArrow(sets, "node long, n long, tokens array<long>").dropDuplicates(["node"]))


def rare_prefixes(sets: DataFrame, similarity: int) -> DataFrame:
    """(token, node, n, left, extra): shared tokens in the prefix that starts with the rarest.

    left counts the tokens from this one on, extra those that no other set has.
    """
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = tokens.join(frequent, "token")
    by_node = Window.partitionBy("node")
    left = F.count("*").over(by_node) - F.row_number().over(by_node.orderBy("sets", "token")) + 1
    return (shared.withColumn("extra", F.col("n") - F.count("*").over(by_node)).withColumn("left", left)
            .where(F.col("left") * 100 >= F.col("n") * similarity)
            .select("token", "node", "n", "left", "extra"))


def linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) that share a prefix token under both hash orders and are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                    F.col("tokens").alias(f"tokens_{name}"))
    prefix = lambda name: (F.floor(F.col(f"n_{name}") * (100 - similarity) / 100) + 1).cast("int")
    first = lambda name: F.slice(f"tokens_{name}", F.lit(1), prefix(name))
    last = lambda name: F.slice(f"tokens_{name}", -prefix(name), prefix(name))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.arrays_overlap(first("a"), first("b")) & F.arrays_overlap(last("a"), last("b")))
            .where(_long_enough(common, F.col("n_a") + F.col("n_b"), similarity))
            .select("a", "b"))


def class_links(sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect all classes which links connect at all."""
    prefixes = materialised(rare_prefixes(sets, similarity))
    typical = prefixes.groupBy("token").agg(F.min(F.struct("extra", "node", "n", "left")).alias("hub"))
    near = (prefixes.join(typical, "token").where("node <> hub.node")
            .where(_long_enough(F.least("left", "hub.left"), F.col("n") + F.col("hub.n"), similarity))
            .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())
    links = materialised(linked(near, sets, similarity))

    # Tokens whose sets lie in several components: compare those outside the token's largest one with all.
    known = connected_components(links)
    rows = materialised(prefixes.join(known, "node", "left")
                        .withColumn("component", F.coalesce("component", "node")))
    mixed = (rows.groupBy("token", "component").agg(F.count("*").alias("sets"))
             .groupBy("token").agg(F.max(F.struct("sets", "component"))["component"].alias("largest"),
                                   F.count("*").alias("components")).where("components > 1"))
    rows = rows.join(mixed.drop("components"), "token")
    other = rows.select("token", *[F.col(c).alias(f"{c}_") for c in ("node", "n", "left", "component", "largest")])
    apart = (rows.where("component <> largest").join(other, "token")
             .where("component <> component_ AND (component_ = largest_ OR node < node_)")
             .where(_long_enough(F.least("left", "left_"), F.col("n") + F.col("n_"), similarity))
             .select(F.least("node", "node_").alias("a"), F.greatest("node", "node_").alias("b")).distinct())
    return links.union(linked(apart, sets, similarity))


def similar_documents(docs: DataFrame, size: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """docs (doc_id, text) as (doc_id, n_shingles, component_id); component_id is its smallest doc_id."""
    keys = materialised(set_keys(docs, size))
    same = ["n_shingles", "low", "high"]
    classes = materialised(keys.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("node")))
    sets = possible_partners(docs, classes.select("node", "n_shingles"), size, similarity)
    components = connected_components(class_links(sets, similarity))
    named = (classes.join(components, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("component_id")))
    return (keys.join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def first_of_each_group(docs: DataFrame, size: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """docs without the near copies: of each group of linked documents, the one with the smallest doc_id stays.

    Rows without a doc_id cannot be named in a group and all stay. Of rows equal
    in doc_id and text one stays; different texts under one doc_id stay or go together.
    """
    first = materialised(similar_documents(docs, size, similarity).where("doc_id = component_id")
                         .groupBy("doc_id").agg((F.count("*") > 1).alias("repeated")))
    kept = lambda repeated: docs.join(first.where(F.col("repeated") == repeated), "doc_id", "left_semi")
    again = kept(True).dropDuplicates(["doc_id", "text"])
    return kept(False).unionByName(again).unionByName(docs.where("doc_id IS NULL"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read(spark, sf_dir, "documents"))
