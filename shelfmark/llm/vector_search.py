"""Nearest neighbours by learned partitions of the vector space.

On a bounded sample, the neighbour graph is cut into parts of equal size that
keep neighbours together. A small classifier learns a vector's part. It then
places every vector in a part, and sends each query to its most probable parts,
as many as the sample shows are needed. There the inner products are exact.

Defined cases: null and zero vectors, and those with null or non-finite
components, take no part; all others have the same length; equal scores go to
the smaller id; a query always sees enough parts to fill its list, or all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfmark.llm.common import hash_sample, materialised, read

NEIGHBOURS = 20

# Vectors that the parts are learned from, picked by a hash of their ids.
SAMPLE_ROWS = 12_000

# Parts, a power of two: the same at every size, so that the parts a query visits, and the candidates
# it gets from them, do not become more with the table. Large parts are compared in blocks.
PARTS = 64

# Share of the sample's true neighbours that the parts sent to must hold.
SAMPLE_RECALL = 0.95

# Vectors and queries that one task compares at a time.
BLOCK_ROWS = 4096


def neighbour_graph(x: np.ndarray, neighbours: int) -> np.ndarray:
    """For each row the rows with the largest inner products, itself left out."""
    near = np.empty((len(x), neighbours), np.int64)
    for at in range(0, len(x), 1000):
        scores = x[at:at + 1000] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at:at + 1000] = np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours]
    return near


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Halve the graph again and again; rows move to the side of their neighbours, half on each."""
    part = np.zeros(len(x), np.int64)
    random = np.random.default_rng(0)
    while parts > 1:
        halves = np.zeros_like(part)
        for p in range(part.max() + 1):
            rows = np.flatnonzero(part == p)
            axis = random.normal(size=x.shape[1])
            own = x[rows] - x[rows].mean(0)
            for _ in range(5):      # towards the direction in which the rows differ most
                axis = own.T @ (own @ axis)
                axis /= np.linalg.norm(axis) or 1
            pull = own @ axis
            for _ in range(rounds):
                side = np.zeros(len(x))
                side[rows] = -1
                side[rows[np.argsort(-pull, kind="stable")[:len(rows) // 2]]] = 1
                pull = side[near[rows]].sum(1) + 0.5 * side[rows]
            halves[rows] = 2 * p + (side[rows] > 0)
        part = halves
        parts //= 2
    return part


def fit_classifier(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier of rows to parts, with a constant as last input."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    weights = np.zeros((x.shape[1], parts), x.dtype)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        chance = _softmax(x @ weights)
        chance[rows, part] -= 1
        slope = x.T @ chance / len(x) + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.3 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    chance = np.exp(scores - scores.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


class Partitions:
    """The classifier, and how many parts a query has to visit."""

    def __init__(self, x: np.ndarray, parts: int, neighbours: int = NEIGHBOURS):
        self.parts, self.visits = parts, parts
        self.weights = np.zeros((x.shape[1] + 1, parts), np.float32)
        if parts > 1:
            near = neighbour_graph(x, min(neighbours, len(x) - 1))
            self.weights = fit_classifier(x, balanced_parts(x, near, parts), parts)
            order = self.ranked(x)
            place = np.empty_like(order)
            np.put_along_axis(place, order, np.arange(parts)[None, :], axis=1)
            held = np.take_along_axis(place, order[:, 0][near], axis=1)
            self.visits = int(np.quantile(held, SAMPLE_RECALL)) + 1

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """All parts for each row, the most probable first."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def usable(vectors: DataFrame) -> DataFrame:
    """vectors (vec_id, embedding) without those that take no part in a search."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", "embedding").where("embedding IS NOT NULL AND vec_id IS NOT NULL").where(finite)
            .where(F.exists("embedding", lambda v: v != 0)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def learn_partitions(vectors: DataFrame) -> Partitions | None:
    """Fit on the sample of usable vectors; None if there is none."""
    sample = hash_sample(vectors, SAMPLE_ROWS, "vec_id").toArrow()
    if not len(sample):
        return None
    parts = 1 << max(0, min(PARTS, len(sample) // 40).bit_length() - 1)
    return Partitions(_matrix(sample["embedding"]).astype(np.float32), parts)


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of rows side by side, added up in one fixed order, so that equal vectors get equal scores."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def _nearest(queries: pa.Table, rows: pa.Table, neighbours: int) -> pa.Table:
    """The nearest rows of one block for each query of one block."""
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(queries) or not len(rows):
        return empty
    rows = rows.sort_by("vec_id")
    ids, x = rows["vec_id"].to_numpy(), _matrix(rows["embedding"]).astype(np.float64)
    # Of equal vectors only the smallest ids can be among the nearest, and one may be the query itself.
    seen: dict[bytes, int] = {}
    keep = np.zeros(len(x), bool)
    for i, row in enumerate(x):
        seen[key] = copies = seen.get(key := row.tobytes(), 0) + 1
        keep[i] = copies <= neighbours + 1
    ids, x = ids[keep], x[keep]
    query_ids, q = queries["vec_id"].to_numpy(), _matrix(queries["embedding"]).astype(np.float64)
    found = []
    for at in range(0, len(q), 256):
        scores = q[at:at + 256] @ x.T
        scores[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        least = np.partition(scores, -neighbours, axis=1)[:, -neighbours] if len(ids) > neighbours else np.full(len(scores), -np.inf)
        a, b = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(np.nan_to_num(least, neginf=0))))[:, None]) & (scores > -np.inf))
        exact = _inner_products(q[at + a], x[b])
        order = np.lexsort((ids[b], -exact, a))
        a, b, exact = a[order], b[order], exact[order]
        first = np.searchsorted(a, a)
        best = np.arange(len(a)) - first < neighbours
        found.append((query_ids[at + a[best]], ids[b[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each of queries its nearest vectors: query_id, rank, vec_id, score. Both have vec_id and embedding."""
    vectors, queries = usable(vectors), usable(queries)
    model = learn_partitions(vectors)
    if model is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def placed(most: int):
        def rows(batches):
            for batch in batches:
                if len(batch):
                    order = model.ranked(_matrix(batch["embedding"]).astype(np.float32))[:, :most]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))],
                        ["vec_id", "embedding", "parts"])
        return rows

    schema = ", ".join(f"{n} {t}" for n, t in vectors.dtypes) + ", parts array<int>"
    indexed = materialised(vectors.mapInArrow(placed(1), schema)
                           .select("vec_id", "embedding", F.col("parts")[0].alias("part")))
    # One row per part, PARTS at most.
    sizes = {row.part: row["count"] for row in indexed.groupBy("part").count().collect()}
    size_of = F.array(*[F.lit(sizes.get(p, 0)) for p in range(model.parts)])
    # The most probable parts, and further ones until they hold enough vectors for a full list.
    before = lambda i: F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0).cast("long"),
                                   lambda sum_, p: sum_ + F.get(size_of, p))
    visited = F.filter("parts", lambda p, i: (i < model.visits) | (before(i) <= neighbours))
    asked = materialised(queries.mapInArrow(placed(model.parts), schema)
                         .select("vec_id", "embedding", F.explode(visited).alias("part")))
    asking = {row.part: row["count"] for row in asked.groupBy("part").count().collect()}
    blocks = lambda counts: F.get(F.array(*[F.lit(counts.get(p, 0) // BLOCK_ROWS + 1) for p in range(model.parts)]), F.col("part"))
    own = lambda counts: F.pmod(F.xxhash64("vec_id"), blocks(counts))
    all_ = lambda counts: F.explode(F.sequence(F.lit(0).cast("long"), blocks(counts).cast("long") - 1))
    left = asked.withColumn("query_block", own(asking)).withColumn("row_block", all_(sizes))
    right = indexed.withColumn("row_block", own(sizes)).withColumn("query_block", all_(asking))
    key = ["part", "row_block", "query_block"]
    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(
        lambda q, r: _nearest(q, r, neighbours), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
