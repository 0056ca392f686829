"""Identify the language of a text in two steps: its family, then the language within it.

Texts become shares of hashed byte trigrams of their letters. One linear support vector machine
per family, against all others, picks the family; within it, one machine for
every pair of languages votes. The machines only compare languages, so a text's
trigrams are also held against those of the language found: a text in none of the
learned languages fits worse than theirs do, and scores below 0.5. One task fits
all this on a bounded sample; it is small, and goes to all tasks.

Defined cases: a null text, or one without any letter, is ``und`` with score 0;
with one learned language everything else is that language, with a score by its
fit; a language with a single labelled text accepts any fit; without labelled
rows everything is ``und``; equal texts get equal answers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfmark.llm.common import materialised, read, small_side

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi ur bn mr pa gu ne si",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
}

UNKNOWN = "und"
BUCKETS = 4096
SCALE = 30      # what the shares of a text add up to

# Texts that the machines are fitted on, in all, shared equally by the languages.
TRAINING_ROWS = 2400

# A text's fit counts as if so many trigrams of a usual text were added, since few trigrams say little.
USUAL_TRIGRAMS = 10

_ROWS_AT_ONCE = 256
_NOT_LETTER = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())


def letters(text: str) -> bytes:
    """The text in small ASCII letters, without digits and punctuation, its words one space apart."""
    return b" ".join(text.encode().lower().translate(None, _NOT_LETTER).split())


def trigram_shares(texts: list[bytes]) -> np.ndarray:
    """One row per text, given as its letters: shares of hashed byte trigrams of all of it, and a constant."""
    shares = np.zeros((len(texts), BUCKETS + 1), np.float32)
    shares[:, BUCKETS] = 1
    for row, text in zip(shares, texts):
        b = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(b) >= 3:
            code = (b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * np.uint32(2654435761) >> np.uint32(20)
            row[:BUCKETS] = np.bincount(code, minlength=BUCKETS) * (SCALE / len(code))
    return shares


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; y is 1 or -1.

    Dual coordinate descent, one text at a time in a fixed shuffled order.
    """
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norms = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = max(-alpha[i], (1 - y[i] * (x[i] @ weights) - alpha[i] * 0.5 / cost) / norms[i])
            alpha[i] += step
            weights += step * y[i] * x[i]
    return weights.astype(np.float32)


def fit_profile(shares: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Logarithms of a language's trigram shares, the usual fit of a text, and how far below it a text may lie.

    The fit is the mean logarithm over a text's trigrams. Each labelled text is
    held out in turn and measured by the others. The limit lies halfway between
    the hundredth of them that fits worst and trigrams picked at random.
    """
    logs = lambda total: np.log(0.99 * total / max(total.sum(), 1e-9) + 0.01 / BUCKETS)
    shares = shares[shares.any(1)]
    total = shares.sum(0, dtype=np.float64)
    profile = logs(total)
    if len(shares) < 2:
        return profile, 0.0, np.inf
    fits = np.array([row @ logs(np.maximum(total - row, 0)) for row in shares]) / SCALE
    usual, worst = np.median(fits), np.quantile(fits, 0.01)
    return profile, usual, usual - worst + max(0, worst - profile.mean()) / 2


class LanguageModel:
    """Machines for families and for pairs of languages within a family, and the trigrams of each language."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        known = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
        names = sorted(set(languages.tolist()))
        self.families: dict[str, list[str]] = {}
        for name in names:
            self.families.setdefault(known.get(name, name), []).append(name)
        of = np.array([known.get(name, name) for name in languages.tolist()])
        self.family_machines = np.stack([
            fit_machine(x, np.where(of == family, 1, -1)) if len(self.families) > 1 else np.eye(1, x.shape[1], BUCKETS)[0]
            for family in self.families]).astype(np.float32)
        profiles = [fit_profile(x[languages == name, :BUCKETS]) for name in names]
        self.names = np.array(names, object)
        self.profiles = np.stack([profile for profile, _, _ in profiles]).astype(np.float32)
        self.usual, self.leeway = (np.array(column) for column in list(zip(*profiles))[1:])
        self.pair_machines = {}
        for members in self.families.values():
            for a, b in combinations(members, 2):
                rows = (languages == a) | (languages == b)
                self.pair_machines[a, b] = fit_machine(x[rows], np.where(languages[rows] == a, 1, -1))

    def predict(self, x: np.ndarray, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, which has so many trigrams, and a score from 0 to 1.

        The score is the least of how clear both steps were and how well the text fits the language.
        """
        chance = lambda margin: 1 / (1 + np.exp(-3 * np.clip(margin, -20, 20)))
        by_family = x @ self.family_machines.T
        family, score = by_family.argmax(1), chance(by_family.max(1))
        language = np.empty(len(x), object)
        for i, members in enumerate(self.families.values()):
            rows = np.flatnonzero(family == i)
            votes = np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                wins = chance(x[rows] @ self.pair_machines[members[a], members[b]])
                votes[:, a] += (wins >= 0.5) + wins / len(members) ** 2
                votes[:, b] += (wins < 0.5) + (1 - wins) / len(members) ** 2
            best = votes.argmax(1) if len(rows) else np.zeros(0, int)
            language[rows] = np.array(members, object)[best]
            for a, b in combinations(range(len(members)), 2):
                wins = chance(x[rows] @ self.pair_machines[members[a], members[b]])
                score[rows] = np.where(best == a, np.minimum(score[rows], wins),
                                       np.where(best == b, np.minimum(score[rows], 1 - wins), score[rows]))
        found = np.searchsorted(self.names, language)
        fit = np.einsum("ij,ij->i", x[:, :BUCKETS], self.profiles[found]) / SCALE
        short = (self.usual[found] - fit) * trigrams / (trigrams + USUAL_TRIGRAMS)
        return language, np.minimum(score, chance(self.leeway[found] - short))


def learn_languages(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on labelled (doc_id, lang, text): of each language as many texts, picked by a hash of their ids."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = materialised(labelled.groupBy("lang").agg(F.count("*").alias("texts")))
    names = counts.limit(rows).count()
    if not names:
        return None
    most = max(1, rows // names)
    # A threshold on the hash leaves about twice as many to be put in order, so no task gets a whole language.
    low_hash = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= F.lit(2.0 * most + 20) / F.col("texts")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = (labelled.select("doc_id", "lang").join(small_side(counts), "lang").where(low_hash)
           .withColumn("turn", turn).where(F.col("turn") <= most))
    ids = materialised(ids.select("doc_id").distinct())

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                x = trigram_shares([letters(text) for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array([row.tobytes() for row in x], pa.binary())],
                                                 ["lang", "x"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = [], []
        for batch in batches:
            names += batch["lang"].to_pylist()
            rows += [np.frombuffer(row, np.float32) for row in batch["x"].to_pylist()]
        if rows:
            model = LanguageModel(np.stack(rows), np.array(names, object))
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    # ids holds at most rows ids, so it is safe to broadcast, and their features fit into one task.
    sample = (labelled.join(F.broadcast(ids), "doc_id").select("lang", "text")
              .mapInArrow(shares, "lang string, x binary").orderBy("lang", "x").limit(2 * rows))
    return pickle.loads(sample.coalesce(1).mapInArrow(fit, "model binary").first().model)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """docs, which has text, with lang_pred and score; other columns are passed through."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                texts = pc.fill_null(part["text"], "").to_pylist()
                language = np.full(len(part), UNKNOWN, object)
                score = np.zeros(len(part))
                rows = np.flatnonzero([model is not None and any(map(str.isalpha, text)) for text in texts])
                if len(rows):
                    plain = [letters(texts[i]) for i in rows]
                    trigrams = np.array([max(0, len(text) - 2) for text in plain])
                    language[rows], score[rows] = model.predict(trigram_shares(plain), trigrams)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(language, pa.string()), pa.array(score)],
                    [*part.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """docs whose language is recognised with some certainty; a missing lang is filled in.

    The machines learn from the rows of docs that have a lang.
    """
    model = learn_languages(docs.select("doc_id", "lang", "text"))
    found = identify_languages(docs.select("text", F.struct("*").alias("document")), model)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
            .select(*[F.coalesce("document.lang", "lang_pred").alias("lang") if name == "lang"
                      else F.col("document")[name].alias(name) for name in docs.columns]))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out).select("doc_id", "lang", "text"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
