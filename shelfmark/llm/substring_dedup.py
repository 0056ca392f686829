"""Remove passages that an earlier document holds too, found with full-text indexes.

A passage is a run of WINDOW words; earlier means a smaller id. Every window has
an anchor, the smallest hash among its short word sequences, so equal windows
have equal anchors. Anchors that only one document holds are put aside. The
stretches of text around the others are dealt to shards by anchor, equal ones
once with their earliest document. Each shard is indexed, and its stretches are
searched backwards in the index, word by word, until a window turns out to be
unique or repeated. An anchor that stands in more different stretches than a
shard holds, as at the edge of a passage that very many documents share, is cut
into windows first, which are dealt to all shards and indexed there.

Defined cases: null and empty texts have no words and lose none; texts shorter
than a window lose none; rows with the same id do not count as earlier to each
other, and each loses words by its own text; rows without an id lose none; white
space becomes single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.common import materialised, read, small_side
from shelfmark.llm.fm_index import FmIndex
from shelfmark.llm.repeats import repeated_tokens
from shelfmark.llm.words import Words, window_hashes, slices, words_of

WINDOW = 13
ANCHOR_WORDS = 4

# A new anchor comes after so many bytes of text, about.
ANCHOR_BYTES = 35

# Windows of one stretch at most, and words of one on average.
STRETCH_WINDOWS = 16
STRETCH_WORDS = 20

# Words that one shard indexes, about.
SHARD_WORDS = 500_000


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a block: their first words, texts and anchors."""
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())
    if len(owner) < WINDOW:
        return np.zeros(0, np.int64), owner[:0], np.zeros(0, np.uint64)
    least = window_hashes(words.hashes(), ANCHOR_WORDS)
    left, reach = WINDOW - ANCHOR_WORDS + 1, 1
    while reach < left:     # the minimum of ever longer runs
        step = min(reach, left - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.flatnonzero(owner[:len(least)] == owner[WINDOW - 1:])
    return start, owner[start], least[start]


def anchor_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct anchors of each text."""
    for words in words_of(texts):
        _, owner, anchor = anchors(words)
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        owner, anchor = owner[change], anchor[change]
        order = np.lexsort((anchor, owner))
        owner, anchor = owner[order], anchor[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        yield words.first_row, np.bincount(owner[new], minlength=len(words.first) - 1), anchor[new]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of texts around anchors that other documents hold: where they start, and their words.

    Of equal stretches in a batch only one has words: that of the earliest
    document. again tells that there are others.
    """
    for batch in (part for whole in batches for part in slices(whole)):
        shared = [np.frombuffer(t, np.uint32) for t in batch["tokens"].to_pylist()]
        ids, copies = batch["doc_id"].to_numpy(), batch["copy"].to_numpy()
        for words in words_of(batch["text"]):
            start, owner, anchor = anchors(words)
            cuts = np.searchsorted(owner, np.arange(len(words.first)))
            rows, kept, again = [], {}, set()
            for text in range(len(words.first) - 1):
                row, here = words.first_row + text, slice(cuts[text], cuts[text + 1])
                known = np.sort(shared[row])
                low = anchor[here].astype(np.uint32)
                held = known[np.minimum(np.searchsorted(known, low), len(known) - 1)] == low
                first, own = start[here][held], anchor[here][held]
                if not len(first):
                    continue
                new = np.ones(len(first), bool)
                new[1:] = (own[1:] != own[:-1]) | (first[1:] != first[:-1] + 1)
                run = np.flatnonzero(new)
                new |= (np.arange(len(first)) - run[np.cumsum(new) - 1]) % STRETCH_WINDOWS == 0
                begins = np.flatnonzero(new)
                ends = np.append(begins[1:], len(first)) - 1
                text_start = words.first[text]
                for a, b, key in zip(first[begins].tolist(), (first[ends] + WINDOW - 1).tolist(), own[begins].tolist()):
                    piece = b" ".join(words.data[words.starts[a]:words.ends[b]].tobytes().split())
                    digest = xxhash.xxh3_64_intdigest(piece)
                    other = kept.get((key, digest))
                    if other is not None:
                        again.add((key, digest))
                    if other is None or ids[row] < rows[other][0]:
                        kept[key, digest] = len(rows)
                    rows.append((ids[row], copies[row], a - text_start, key - (1 << 63), digest - (1 << 63), piece))
            if rows:
                stays = np.zeros(len(rows), bool)
                stays[list(kept.values())] = True
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])]
                columns[5] = pc.if_else(pa.array(stays), columns[5], pa.scalar(None, pa.binary()))
                several = pa.array([(row[3] + (1 << 63), row[4] + (1 << 63)) in again for row in rows])
                yield pa.RecordBatch.from_arrays(
                    [*columns, several], ["doc_id", "copy", "start", "anchor", "digest", "words", "again"])


def _search(shard: pa.Table) -> pa.Table:
    """For each different stretch of a shard, the earliest document of each of its windows.

    Stretches of one document that has all their windows first are left out.
    """
    keys = [shard[name].to_numpy() for name in ("doc_id", "digest", "anchor")]
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = (keys[2][order[1:]] != keys[2][order[:-1]]) | (keys[1][order[1:]] != keys[1][order[:-1]])
    alone = (np.diff(np.append(np.flatnonzero(new), len(order))) == 1)
    shard = shard.take(pa.array(order[new]))
    alone &= ~shard["again"].to_numpy()
    lists = pc.split_pattern(shard["words"].combine_chunks().cast(pa.string()), " ")
    sizes = pc.list_value_length(lists).to_numpy()
    numbers = lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)       # 0 stands between stretches
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False
    text[inside] = numbers
    place = np.arange(len(text)) - begins[owner]
    ends = np.flatnonzero(inside & (place >= WINDOW - 1))
    earliest = shard["doc_id"].to_numpy()
    index = FmIndex(text)
    which, low, high = index.repeats(text, ends, WINDOW)
    found = earliest[owner[ends]]
    if len(which):
        by_row = np.append(earliest[owner[index.rows]], 0)
        starts, of = np.unique(low, return_inverse=True)
        stops = np.zeros(len(starts), np.int64)
        stops[of] = high
        found[which] = np.minimum.reduceat(by_row, np.column_stack([starts, stops]).ravel())[::2][of]
    cuts = np.concatenate([[0], np.cumsum(sizes - WINDOW + 1)]).astype(np.int32)
    least = np.minimum.reduceat(found, cuts[:-1])
    return pa.table({
        "anchor": shard["anchor"], "digest": shard["digest"], "least": least,
        "earliest": pa.ListArray.from_arrays(pa.array(cuts), pa.array(found))}).filter(pa.array(~alone | (least < earliest)))


def _searched(stretches: DataFrame) -> DataFrame:
    """stretches (doc_id, anchor, digest, words, again) dealt to shards and searched there."""
    shards = stretches.count() * STRETCH_WORDS // SHARD_WORDS + 1
    return (stretches.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
            .applyInArrow(_search, "anchor long, digest long, least long, earliest array<long>"))


def _searched_by_window(stretches: DataFrame) -> DataFrame:
    """As _searched, but every window of the stretches is dealt by all its words."""
    words = F.split(F.col("words").cast("string"), " ")
    windows = F.transform(F.sequence(F.lit(1), F.size("list") - WINDOW + 1),
                          lambda i: F.array_join(F.slice("list", i, WINDOW), " "))
    once = stretches.groupBy("anchor", "digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("words").alias("words"), (F.max("again") | (F.count("*") > 1)).alias("again"))
    windows = materialised(
        once.select("doc_id", "anchor", "digest", "again", words.alias("list"))
        .select("doc_id", "anchor", "digest", "again", F.posexplode(windows).alias("place", "words"))
        .withColumn("key", F.xxhash64("words")))
    found = _searched(windows.select("doc_id", F.col("key").alias("anchor"), F.xxhash64("words", F.lit(1)).alias("digest"),
                                     F.col("words").cast("binary").alias("words"), "again"))
    found = found.select(F.col("anchor").alias("key"), F.get("earliest", F.lit(0)).alias("found"))
    # A window that only one document holds, once, is not among those found.
    return (windows.join(found, "key", "left").groupBy("anchor", "digest")
            .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("found", "doc_id").alias("first")))).alias("windows"))
            .select("anchor", "digest", F.array_min("windows.first").alias("least"), F.col("windows.first").alias("earliest")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """docs (doc_id, copy, text): (doc_id, copy, passages), the first words of windows that an earlier document holds.

    copy tells texts apart that share an id.
    """
    shared = repeated_tokens(docs, anchor_sets, ANCHOR_BYTES).drop("shared")
    stretches = materialised(docs.join(shared, "doc_id").mapInArrow(
        _cut, "doc_id long, copy long, start long, anchor long, digest long, words binary, again boolean"))
    distinct = stretches.where("words IS NOT NULL").drop("copy", "start")
    crowded = materialised(distinct.groupBy("anchor").agg(F.count_distinct("digest").alias("stretches"))
                           .where(F.col("stretches") > SHARD_WORDS // STRETCH_WORDS).select("anchor"))
    if crowded.isEmpty():
        verdicts = _searched(distinct)
    else:
        verdicts = (_searched(distinct.join(small_side(crowded), "anchor", "left_anti"))
                    .unionByName(_searched_by_window(distinct.join(small_side(crowded), "anchor", "left_semi"))))
    return (stretches.select("doc_id", "copy", "start", "anchor", "digest").join(materialised(verdicts), ["anchor", "digest"])
            .where("least < doc_id")
            .select("doc_id", "copy", F.transform(F.filter(F.transform("earliest", lambda e, i: F.when(e < F.col("doc_id"), i)),
                                                           lambda i: i.isNotNull()), lambda i: F.col("start") + i).alias("starts"))
            .groupBy("doc_id", "copy").agg(F.flatten(F.collect_list("starts")).alias("passages")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text): n_words, n_removed and the words that stay, joined by single spaces."""
    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, passages in zip(pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist(), batch["passages"]):
                words = text.split()
                removed = 0
                if passages.is_valid:
                    starts = passages.values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + WINDOW, -1)
                    stay = np.cumsum(change)[:-1] == 0
                    removed = len(words) - int(stay.sum())
                    words = [words[i] for i in np.flatnonzero(stay)]
                rows.append((len(words) + removed, removed, b" ".join(words)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "rest"])

    docs = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    return docs.join(repeated_passages(docs), ["doc_id", "copy"], "left").mapInArrow(
        rest, "doc_id long, n_words long, n_removed long, rest binary").withColumn("rest", F.col("rest").cast("string"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses, and a digest of the others."""
    return without_repeats(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("rest", 256).alias("kept_sha256"))
