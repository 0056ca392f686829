"""Find which hashed tokens of documents occur in other documents too."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfmark.llm.words import slices

# Tokens that one task compares at a time, about.
BUCKET_TOKENS = 2_000_000

# (first row, number of tokens of each text, tokens): a text's tokens are distinct.
Tokens = Iterator[tuple[int, np.ndarray, np.ndarray]]

_FIELDS = ["bucket", "slice", "ids", "open", "settled", "tokens", "settled_tokens", "known", "holders"]


def repeated_tokens(docs: DataFrame, tokens_of: Callable[[pa.Array], Tokens], bytes_per_token: int,
                    keep_tokens: bool = True) -> DataFrame:
    """For docs (doc_id, text): doc_id, shared (number of tokens) and tokens (low 32 bits, as bytes).

    tokens are those that more than one document holds. Documents that share
    none are left out. This is for filters: buckets compare the low 32 bits of
    tokens, so that about one in a thousand is taken for shared although it is
    not, and none is missed.

    Tasks deal the tokens of a slice of documents to buckets by hash, as
    arrays, and what the buckets find goes back to the slice. A token that repeats
    within a batch is counted there and goes to its bucket once, so that one
    which most documents hold is no burden. Without keep_tokens, only shared
    is filled in, and less is sent.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = np.uint64(max(1, int(total // bytes_per_token // BUCKET_TOKENS).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            parts = list(tokens_of(batch["text"]))
            if not sum(len(p[2]) for p in parts):
                continue
            tokens = np.concatenate([p[2] for p in parts])
            owner = np.repeat(np.arange(len(batch), dtype=np.int32), np.concatenate([p[1] for p in parts]))
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            repeats = _group_sums(tokens, np.ones(len(tokens), np.int32)) > 1
            known, holders = np.unique(tokens[repeats], return_counts=True)
            known_bucket = known >> (np.uint64(64) - bits)
            bucket = (tokens >> (np.uint64(64) - bits)).astype(np.uint16 if bits <= 16 else np.uint64)
            tokens, known = tokens.astype(np.uint32), known.astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            present, cuts = np.unique(bucket[order], return_index=True)
            rows = []
            for b, own in zip(present.tolist(), np.split(order, cuts[1:])):
                used, place = np.unique(owner[own], return_inverse=True)
                again = repeats[own]
                count = lambda where: np.bincount(place[where], minlength=len(used)).astype(np.int32)
                here = slice(*np.searchsorted(known_bucket, [b, b + 1]))
                rows.append((b, int(ids[0]), *(column.tobytes() for column in (
                    ids[used].astype(np.int64), count(~again), count(again), tokens[own[~again]],
                    tokens[own[again]] if keep_tokens else tokens[:0], known[here], holders[here].astype(np.int32)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 7)], _FIELDS)

    def compare(bucket: pa.Table) -> pa.Table:
        kinds = [np.int64, np.int32, np.int32, np.uint32, np.uint32, np.uint32, np.int32]
        ids, opened, settled, tokens, settled_tokens, known, holders = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), kind) for name, kind in zip(_FIELDS[2:], kinds))
        weights = np.concatenate([np.ones(len(tokens), np.int32), np.zeros(len(settled_tokens), np.int32), holders])
        counts = _group_sums(np.concatenate([tokens, settled_tokens, known]), weights).astype(np.int32)
        shared = counts[:len(tokens)] > 1
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), opened)[shared]
        number = (settled + np.bincount(owner, minlength=len(ids))).astype(np.int32)
        if keep_tokens:
            owner = np.concatenate([owner, np.repeat(np.arange(len(ids), dtype=np.int32), settled)])
            tokens = np.concatenate([tokens[shared], settled_tokens])[np.argsort(owner, kind="stable")]
        ends = np.cumsum([len(x) // 8 for x in bucket["ids"].to_pylist()])
        token_ends = np.concatenate([[0], np.cumsum(number)])[ends] if keep_tokens else np.zeros(len(ends), np.int64)
        part = lambda column, stops: [x.tobytes() for x in np.split(column[:stops[-1]], stops[:-1])]
        return pa.table({"slice": bucket["slice"], "ids": part(ids, ends), "shared": part(number, ends),
                         "tokens": part(tokens, token_ends)})

    def gather(found: pa.Table) -> pa.Table:
        ids, number, tokens = (np.frombuffer(b"".join(found[name].to_pylist()), kind)
                               for name, kind in (("ids", np.int64), ("shared", np.int32), ("tokens", np.uint32)))
        some = number > 0
        own, place = np.unique(ids[some], return_inverse=True)
        total = np.bincount(place, number[some], len(own)).astype(np.int64)
        order = np.argsort(np.repeat(place, number[some]), kind="stable") if keep_tokens else np.zeros(0, np.int64)
        stops = np.cumsum(total)[:-1] if keep_tokens else np.zeros(max(0, len(own) - 1), np.int64)
        tokens = pa.array([x.tobytes() for x in np.split(tokens[order], stops)][:len(own)], pa.binary())
        return pa.table({"doc_id": own, "shared": total, "tokens": tokens})

    dealt = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        deal, ", ".join([f"{name} long" for name in _FIELDS[:2]] + [f"{name} binary" for name in _FIELDS[2:]]))
    return (dealt.groupBy("bucket")
            .applyInArrow(compare, "slice long, ids binary, shared binary, tokens binary")
            .groupBy("slice").applyInArrow(gather, "doc_id long, shared long, tokens binary"))


def _group_sums(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each token, the weights of all equal tokens together."""
    order = np.argsort(tokens)
    ordered = tokens[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))[:len(tokens)]
    sums = np.zeros(len(tokens), np.int64)
    if len(tokens):
        sums[order] = np.repeat(np.add.reduceat(weights[order], starts), np.diff(np.append(starts, len(tokens))))
    return sums
