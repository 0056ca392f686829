"""Score the quality of texts with a factorisation machine.

Its inputs are the shares of hashed words, and statistics of how the text is
built: shares of letters, capitals, digits, symbols and punctuation, repeated
words, and the lengths of words, lines and the text. Besides a weight, each
input has a short vector, and the product of two vectors says what the inputs
mean together: capitals say little in a heading and much in a long text. All
pairs are added up in linear time, as half the difference between the square
of the sum and the sum of the squares.

One task fits the machine on a bounded sample; it is small, and goes to all tasks.

Defined cases: null and empty texts have all inputs 0 and are scored like any
other; equal texts get equal scores, but for rounding; with labels of one kind only every score
is that label, and 0 without labels.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.common import hash_sample, materialised, read
from shelfmark.llm.words import slices, words_of

WORD_BUCKETS = 1024
FACTORS = 4

# Labelled texts that the machine is fitted on, picked by a hash of the id.
TRAINING_ROWS = 20_000

GOOD_FROM = 0.7

_ROWS_AT_ONCE = 1024

# Bytes whose shares of the text are inputs; the last kind are bytes of letters beyond ASCII.
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".,;:", "!?", "'\"()-",
          "#*$%&|<>", "{}[]=_~^\\/@+`")
_KIND_OF = np.full(256, len(_KINDS) + 1)
for _kind, _characters in enumerate(_KINDS):
    _KIND_OF[[ord(c) for c in _characters]] = _kind
_KIND_OF[128:] = len(_KINDS)
STATISTICS = len(_KINDS) + 2 + 4
INPUTS = WORD_BUCKETS + STATISTICS


def inputs(texts: pa.Array) -> np.ndarray:
    """One row of inputs per text: shares of hashed words, scaled to length 1, then the statistics."""
    texts = pc.fill_null(texts, "")
    x = np.zeros((len(texts), INPUTS), np.float32)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))])
    for words in words_of(texts):
        number = len(words.first) - 1
        rows = slice(words.first_row, words.first_row + number)
        owner, hashes = np.repeat(np.arange(number), words.counts()), words.hashes()
        buckets = np.bincount(owner * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
                              minlength=number * WORD_BUCKETS).reshape(number, -1)
        x[rows, :WORD_BUCKETS] = buckets / np.maximum(np.sqrt((buckets ** 2).sum(1, keepdims=True)), 1)

        size = np.diff(ends[words.first_row:words.first_row + number + 1])
        text_of = np.repeat(np.arange(number), size)
        kinds = np.bincount(text_of * (len(_KINDS) + 2) + _KIND_OF[words.data],
                            minlength=number * (len(_KINDS) + 2)).reshape(number, -1)
        order = np.lexsort((hashes, owner))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
        count = np.maximum(words.counts(), 1)
        lines = kinds[:, _KINDS.index("\n")] + 1
        x[rows, WORD_BUCKETS:] = np.column_stack([
            kinds / np.maximum(size, 1)[:, None], np.bincount(owner[order[new]], minlength=number) / count,
            np.log1p(size / count), np.log1p(size / lines), np.log1p(words.counts())])
    return x


class FactorisationMachine(NamedTuple):
    """weights: one per input; factors: one row per input; scale and middle of the statistics."""
    constant: float
    weights: np.ndarray
    factors: np.ndarray
    middle: np.ndarray
    scale: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.middle) * self.scale
        pairs = (x @ self.factors) ** 2 - x ** 2 @ self.factors ** 2
        return self.constant + x @ self.weights + pairs.sum(1) / 2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x).astype(np.float64), -30, 30)))


def fit_machine(x: np.ndarray, good: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 0.02,
                decay: float = 1e-4) -> FactorisationMachine:
    """Fit on inputs and labels (1 or 0) by logistic loss, in small steps with a momentum for each number."""
    random = np.random.default_rng(0)
    middle, scale = np.zeros(INPUTS, np.float32), np.ones(INPUTS, np.float32)
    middle[WORD_BUCKETS:] = x[:, WORD_BUCKETS:].mean(0)
    scale[WORD_BUCKETS:] = 1 / np.maximum(x[:, WORD_BUCKETS:].std(0), 1e-3) / np.sqrt(STATISTICS)
    share = np.clip(good.mean(), 1e-6, 1 - 1e-6)
    constant = float(np.log(share / (1 - share)))
    if share in (1e-6, 1 - 1e-6):
        return FactorisationMachine(np.copysign(np.inf, constant), np.zeros(INPUTS, np.float32),
                                    np.zeros((INPUTS, FACTORS), np.float32), middle, scale)
    numbers = np.concatenate([np.zeros((INPUTS, 1)), 0.05 * random.normal(size=(INPUTS, FACTORS))], 1).astype(np.float32)
    first, second = np.zeros_like(numbers), np.zeros_like(numbers)
    order = np.concatenate([random.permutation(len(x)) for _ in range(steps * batch // len(x) + 1)])
    for step in range(steps):
        own = order[step * batch:(step + 1) * batch]
        machine = FactorisationMachine(constant, numbers[:, 0], numbers[:, 1:], middle, scale)
        error = ((machine.scores(x[own]) - good[own]) / len(own)).astype(np.float32)
        z = (x[own] - middle) * scale
        slope = np.column_stack([z.T @ error, z.T @ (error[:, None] * (z @ machine.factors))
                                 - machine.factors * ((z ** 2).T @ error)[:, None]]) + decay * numbers
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        left = rate * (1 - step / steps)
        numbers = numbers - left * (first / (1 - 0.9 ** (step + 1))) / (np.sqrt(second / (1 - 0.99 ** (step + 1))) + 1e-6)
        constant -= left * float(error.sum())
    return FactorisationMachine(constant, numbers[:, 0], numbers[:, 1:], middle, scale)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine | None:
    """Fit on texts of docs (doc_id, text) that labels (doc_id, quality) marks; labels are cut to rows before they meet texts."""
    chosen = materialised(hash_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), rows, "doc_id"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part["quality"], pa.array([row.tobytes() for row in inputs(part["text"])], pa.binary())], ["quality", "x"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, x = [], []
        for batch in batches:
            good += batch["quality"].to_pylist()
            x += [np.frombuffer(row, np.float32) for row in batch["x"].to_pylist()]
        if x:
            yield pa.RecordBatch.from_pydict({"machine": [pickle.dumps(fit_machine(np.stack(x), np.array(good, np.float32)))]})

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("long"), "text")
              .mapInArrow(measure, "quality long, x binary").orderBy("quality", "x").limit(2 * rows))
    found = sample.coalesce(1).mapInArrow(fit, "machine binary").first()
    return pickle.loads(found.machine) if found else None


def score_quality(docs: DataFrame, machine: FactorisationMachine | None) -> DataFrame:
    """docs (text, further columns) with score, from 0 to 1, in place of text."""
    others = [(name, kind) for name, kind in docs.dtypes if name not in ("text", "score")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                scores = machine.scores(inputs(part["text"])) if machine else np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([*(part[name] for name, _ in others), pa.array(scores)],
                                                 [*(name for name, _ in others), "score"])

    return docs.select("text", *[name for name, _ in others]).mapInArrow(
        rate, ", ".join([f"`{name}` {kind}" for name, kind in others] + ["score double"]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = learn_quality(docs, read(spark, sf_dir, "labels").where(~held_out))
    return score_quality(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
