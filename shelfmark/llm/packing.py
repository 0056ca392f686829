"""Pack documents into training sequences of several permitted lengths.

The longest piece that waits opens a sequence. Each permitted length is tried
by best fit: the longest waiting piece that the room left can hold goes in, until
none can. The length that costs least per word it really holds is taken, with
those pieces, so no sequence is longer than its contents need.

Pieces are dealt at random to groups of bounded size, which are packed side by
side; a group wastes at most a few sequences of its own.

Defined cases: a document longer than the longest sequence is cut into pieces,
of which all are packed; a null or empty text has one row with length 0 and no
sequence; equal rows are packed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.common import materialised, read, word_count

LENGTHS = (512, 1024, 2048, 4096)

# Attention makes long sequences dearer: a word costs twice as much in one of this length.
DOUBLE_COST = 32_768

PIECES_PER_GROUP = 50_000


def sequence_cost(length: int) -> float:
    return length * (1 + length / DOUBLE_COST)


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and its place there, and the length of each sequence.

    Every piece has at least one word, and none is longer than the longest permitted length.
    """
    lengths = sorted(lengths)
    order = np.argsort(sizes, kind="stable")
    # Pieces of one size lie together in order, and those that wait come first.
    waiting = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    first = np.searchsorted(sizes[order], np.arange(len(waiting))).tolist()
    shorter = [size if number else max(size - 1, 0) for size, number in enumerate(waiting)]

    def longest_waiting(room: int) -> int:
        """The largest size up to room of which a piece waits, or 0."""
        while shorter[room] != room:
            shorter[room] = room = shorter[shorter[room]]
        return room

    def fill(length: int) -> tuple[float, int, list[tuple[int, int]]]:
        """The cost per word of a sequence filled from the waiting pieces, its length, and how many it takes of which size."""
        taken, room, size = [], length, longest_waiting(lengths[-1])
        while size:
            number = min(waiting[size], room // size)
            taken.append((size, number))
            room -= number * size
            size = longest_waiting(min(room, size - 1))
        return sequence_cost(length) / (length - room), length, taken

    sequence, place, chosen = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    while longest := longest_waiting(lengths[-1]):
        _, length, taken = min(fill(length) for length in lengths if length >= longest)
        used = 0
        for size, number in taken:
            waiting[size] -= number
            pieces = order[first[size] + waiting[size]:][:number]
            sequence[pieces], place[pieces] = len(chosen), used + size * np.arange(number)
            used += size * number
            if not waiting[size]:
                shorter[size] = size - 1
        chosen.append(length)
    return sequence, place, np.array(chosen, np.int64)


def pack(sizes: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """sizes (doc_id, size) as pieces: piece_start, piece_size, sequence_id, sequence_length, position."""
    longest = max(lengths)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = materialised(
        sizes.select("doc_id", "size", F.explode(starts).alias("piece_start"))
        .select("doc_id", "piece_start", F.least(F.col("size") - F.col("piece_start"), F.lit(longest)).alias("piece_size"),
                F.xxhash64(F.monotonically_increasing_id()).alias("turn")))
    groups = pieces.count() // PIECES_PER_GROUP + 1
    doc_type = dict(sizes.dtypes)["doc_id"]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("piece_size", "descending"), ("turn", "ascending")])
        sequence, place, length = best_fit(group["piece_size"].to_numpy(), lengths)
        first = group["group"][0].as_py() << 32
        return pa.table({
            "doc_id": group["doc_id"], "piece_start": group["piece_start"], "piece_size": group["piece_size"],
            "sequence_id": first + sequence, "sequence_length": length[sequence], "position": place})

    packed = (pieces.where("piece_size > 0").withColumn("group", F.pmod("turn", F.lit(groups)))
              .groupBy("group").applyInArrow(
                  pack_group, f"doc_id {doc_type}, piece_start long, piece_size long, sequence_id long, "
                              "sequence_length long, position long"))
    nothing = F.lit(None).cast("long")
    return packed.union(pieces.where("piece_size = 0").select(
        "doc_id", "piece_start", "piece_size", nothing, nothing, nothing))


def packed_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """docs (doc_id, text) packed by their numbers of words."""
    return pack(docs.select("doc_id", word_count(F.col("text")).alias("size")), lengths)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packed_documents(read(spark, sf_dir, "documents"))
