"""Score texts for toxicity with gradient-boosted trees over a dozen dense features.

Features are densities of insults (a short list, and words that labelled toxic
texts use far more than others), how often they stand near a word that
addresses the reader, disguised insults, capitals and punctuation. The trees'
output is calibrated with an isotonic fit on labelled texts that they did not
learn from, so a score is the share of such texts that are toxic.

Defined cases: null and empty texts have all features 0 and are scored like any
other; equal texts get equal scores; if labels of one kind only are given,
every score is 0 or 1 accordingly, and 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.common import hash_sample, materialised, read
from shelfmark.llm.words import split_words

INSULTS = """idiot idiots idiotic moron morons moronic stupid dumb fool loser losers scum trash garbage clown worthless
pathetic disgusting filthy vermin coward liar jerk bastard bitch asshole dickhead shithead fuck fucking cunt whore slut
faggot retard retarded pig freak ugly imbecile dummkopf arschloch idioten blöd scheiße connard salope imbécile abruti
estúpido idiota imbécil pendejo puta gilipollas""".split()

ADDRESS = "you your yours yourself u ur du dein deine dich dir ihr euch tu toi ton ta tes vous votre tú ti tus usted".split()

# Digits and signs that stand for letters in disguised words; an asterisk stands for any one letter.
DISGUISE = str.maketrans("0134578@$!", "oieastbasi", ".-_")
_ENDINGS = ".,;:!?\"'()"

NEAR = 5

# Labelled texts that the trees and the word list are fitted on, picked by a hash of the id.
TRAINING_ROWS = 20_000

# Learned insults are in this share of toxic texts, and so many times as common there as elsewhere.
LEAST_TOXIC_SHARE = 0.02
LEAST_RATIO = 10
MOST_LEARNED = 500

TOXIC_FROM = 0.7

FEATURES = ("insults", "learned", "any_insult", "near_address", "address", "disguised", "capitals", "shouted",
            "exclamations", "punctuation", "length")


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, text of each word, hash of each word): runs of letters, A-Z in lower case."""
    for words in split_words(texts, letters_only=True, lower=True):
        yield words.first_row, np.repeat(np.arange(len(words.first) - 1), words.counts()), words.hashes()


def hashes_of(words: list[str]) -> np.ndarray:
    return np.concatenate([h for _, _, h in word_hashes(pa.array(words, pa.string()))] or [np.zeros(0, np.uint64)])


_INSULTS_BY_LENGTH = {size: [w for w in INSULTS if len(w) == size] for size in {len(w) for w in INSULTS}}


def _disguised(text: str) -> str:
    """Words of text that hold digits or signs, with those read as letters."""
    found = []
    for word in text.split():
        word = word.strip(_ENDINGS)
        if word.isalpha() or not any(c in word for c in "0134578@$!*.-_"):
            continue
        word = word.lower().translate(DISGUISE)
        if "*" in word and any(c != "*" for c in word):
            word = next((insult for insult in _INSULTS_BY_LENGTH.get(len(word), ())
                         if all(a in ("*", b) for a, b in zip(word, insult))), "")
        found.append(word)
    return " ".join(found)


def measure(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """The features of each text, one row per text."""
    texts = pc.fill_null(texts, "")
    insults, address = np.sort(hashes_of(INSULTS)), np.sort(hashes_of(ADDRESS))
    learned = np.union1d(learned, insults)
    out = np.zeros((len(texts), len(FEATURES)))
    rows = out.T
    for first, owner, hashes in word_hashes(texts):
        size = int(owner[-1]) + 1 if len(owner) else 0
        count = lambda where: np.bincount(owner[where], minlength=size)
        here = slice(first, first + size)
        insult, addressed = np.isin(hashes, insults), np.isin(hashes, address)
        known = np.flatnonzero(np.isin(hashes, learned))
        places = np.flatnonzero(addressed)
        near = np.zeros(len(known), bool)
        for at in range(-NEAR, NEAR + 1):
            other = np.clip(known + at, 0, len(hashes) - 1)
            near |= addressed[other] & (owner[other] == owner[known])
        rows[0, here], rows[1, here] = count(insult), count(known)
        rows[3, here], rows[4, here] = count(known[near]), count(places)
        rows[10, here] = count(slice(None))
    strings = texts.to_pylist()
    hidden = pa.array([_disguised(text) for text in strings], pa.string())
    for first, owner, hashes in word_hashes(hidden):
        if len(owner):
            rows[5, first:first + int(owner[-1]) + 1] = np.bincount(owner[np.isin(hashes, insults)], minlength=int(owner[-1]) + 1)
    words = np.maximum(rows[10], 1)
    rows[2] = rows[1] + rows[5]
    for i, text in enumerate(strings):
        ascii_ = text.encode("ascii", "ignore")
        rows[6, i] = len(ascii_.translate(None, _NOT_CAPITAL))
        rows[8, i] = text.count("!") + text.count("?")
        rows[9, i] = len(ascii_.translate(None, _NOT_PUNCTUATION))
        rows[7, i] = sum(w.isupper() and len(w) > 2 for w in text.split()) if rows[6, i] > 0.2 * words[i] else 0
    out[:, [0, 1, 3, 4, 5, 6, 7, 8, 9]] /= words[:, None]
    rows[10] = np.log1p(rows[10])
    return out


_NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b < 91)
_NOT_PUNCTUATION = bytes(b for b in range(256) if b not in b",.;:-'\"()")


def features(docs: DataFrame, learned: np.ndarray) -> DataFrame:
    """docs, which has text, with FEATURES in its place."""
    others = [(name, kind) for name, kind in docs.dtypes if name != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name, _ in others), *map(pa.array, measure(batch["text"], learned).T.copy())],
                    [*(name for name, _ in others), *FEATURES])

    return docs.mapInArrow(rows, ", ".join([f"`{n}` {k}" for n, k in others] + [f"{n} double" for n in FEATURES]))


def learn_insults(labelled: DataFrame) -> np.ndarray:
    """Hashes of words that toxic texts of labelled (toxic, text) hold far more often than others."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for first, owner, hashes in word_hashes(batch["text"]):
                pairs = np.unique(np.rec.fromarrays([hashes, owner]))
                word, counts = np.unique(pairs.f0, return_counts=True)
                marked = np.bincount(np.searchsorted(word, pairs.f0), toxic[first + pairs.f1], len(word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(counts - marked), pa.array(marked)], ["word", "clean", "toxic"])

    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = total["toxic"] or 0, total["all"] - (total["toxic"] or 0)
    words = (labelled.select("toxic", "text").mapInArrow(distinct, "word long, clean double, toxic double")
             .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= max(5, LEAST_TOXIC_SHARE * toxic))
                    & (F.col("toxic") * clean >= LEAST_RATIO * (F.col("clean") + 1) * toxic))
             .orderBy(F.desc("toxic"), "word").limit(MOST_LEARNED).select("word"))
    return np.array([row.word for row in words.collect()], np.int64).view(np.uint64)


def score_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """docs (doc_id, text) with score, learned from those that labelled (doc_id, toxic) marks.

    labelled is cut to TRAINING_ROWS before it meets the texts; a fifth of it calibrates.
    """
    chosen = materialised(hash_sample(labelled.where("toxic IS NOT NULL").select("doc_id", "toxic"), TRAINING_ROWS, "doc_id"))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("toxic").cast("double").alias("toxic"), "text"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    learned = learn_insults(sample.where(~calibrates))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    known = vectors.transform(materialised(features(sample, learned)))
    kinds = [row.toxic for row in known.where(~calibrates).select("toxic").distinct().collect()]
    measured = features(docs.select("doc_id", "text"), learned)
    if len(kinds) < 2:
        return measured.select("doc_id", F.lit(kinds[0] if kinds else 0.0).alias("score"))
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=3, seed=7).fit(known.where(~calibrates))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1]).drop("prediction")
    fitted = raw(known.where(calibrates)).select("raw", "toxic")
    if fitted.isEmpty():
        return raw(vectors.transform(measured)).select("doc_id", F.col("raw").alias("score"))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(fitted)
    score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return isotonic.transform(raw(vectors.transform(measured))).select("doc_id", score.alias("score"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    return score_texts(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
