"""Split and hash the words of many texts at once with NumPy, inside Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters, so
UTF-8 text is split as its characters would be. Texts are taken in blocks of
about BLOCK_BYTES, which keeps the working arrays small; a longer text is a
block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
# Everything but ASCII letters and the bytes of other characters.
_NOT_LETTER = np.array([not (b >= 128 or chr(b).isalpha()) for b in range(256)])
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about most_bytes each."""
    rows = max(1, len(batch) * most_bytes // max(1, batch.nbytes))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


class Words(NamedTuple):
    """The words of consecutive texts: text i has words first[i] up to first[i + 1]."""
    first_row: int
    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes: their sum weighted by powers of a number, scrambled."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * power[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def _power_tables(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(length, base)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a string column, block by block; null has none. lower: A-Z become a-z."""
    return split_words(texts, False, lower)


def split_words(texts: pa.Array, letters_only: bool, lower: bool) -> Iterator[Words]:
    """As words_of; with letters_only, words end at ASCII digits and punctuation too."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[row]:offsets[end]]
        yield _split(row, _SMALL[block] if lower else block, offsets[row:end + 1] - offsets[row],
                     _NOT_LETTER if letters_only else _GAP)
        row = end


def _split(first_row: int, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Words:
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    gap = gaps[data]
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    return Words(first_row, data, np.searchsorted(starts, offsets), starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of size words, texts run together: entry i covers words i up to i + size."""
    length = max(0, len(hashes) - size + 1)
    total = np.zeros(length, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:i + length]
    return mix(total)
