"""Remove lines that many documents of a host repeat, and reject documents that little is left of.

Lines are normalised (case, digits, punctuation and spacing do not count) and
hashed. A line that more distinct documents of one host hold than the limits
allow is boilerplate: menus, notices, footers. The more documents hold a line,
the smaller the share of the host that they must be; for a long line, which
hardly recurs by chance, many documents are enough at any share. Copies of a
whole text count as one document, so a text that was merely copied keeps its lines.

Defined cases: a null or empty text has no words and fails the length rule;
documents without a host form one host; lines without a letter or digit are
never removed; equal rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.common import materialised, read
from shelfmark.llm.words import window_hashes, words_of

# A line is boilerplate on a host if more documents than this hold it, in number and as a share.
MOST_DOCUMENTS = 50
MOST_SHARE = 0.01

# So it is if these fewer documents hold it with the same digits; rows of data often differ in nothing else.
FEW_DOCUMENTS = 4
FEW_SHARE = 0.05

# A line of so many words is boilerplate on a host of any size if more documents than this hold it.
LONG_LINE = 8
MOST_WITH_LONG_LINE = 200

# A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3

LEAST_WORDS = 20
MOST_REPEATED = 30      # per cent of the words
REPEAT_WINDOW = 8

_PLAIN = bytes(48 if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))
_NOT_WORDING = bytes(b for b in range(128) if not chr(b).isalnum())
_NOT_DIGIT = bytes(b for b in range(256) if not 48 <= b < 58)
_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_NOT_SYMBOL = bytes(b for b in range(256) if b not in b"#*$%&|<>")


def _line_key(line: bytes) -> int:
    """Hash of a normalised line, signed; 0 if it has no letter or digit."""
    plain = line.translate(_PLAIN, _NOT_WORDING)
    return xxhash.xxh3_64_intdigest(plain) - (1 << 63) if plain else 0


def repeated_words(texts: pa.Array, window: int = REPEAT_WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and those in runs of window words that it holds twice or more."""
    counts, repeated = [], []
    for words in words_of(texts):
        n = words.counts()
        runs = window_hashes(words.hashes(), window)
        owner = np.repeat(np.arange(len(n)), n)
        inside = np.flatnonzero(owner[:len(runs)] == owner[window - 1:]) if len(runs) else np.zeros(0, np.int64)
        keys = runs[inside] + owner[inside].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        again = inside[np.unique(np.concatenate([order[same], order[same + 1]]))]
        change = np.zeros(len(owner) + 1, np.int64)
        change[again] += 1
        change[again + window] -= 1
        counts.append(n)
        repeated.append(np.bincount(owner[np.cumsum(change)[:-1] > 0], minlength=len(n)))
    return np.concatenate(counts), np.concatenate(repeated)


def measure(docs: DataFrame) -> DataFrame:
    """docs (doc_id, host, text) with counts of the text, a hash of it, and its lines with their words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n_words, n_repeat = repeated_words(batch["text"])
            found = []
            for text in pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist():
                seen, lines, digits, n_dup = set(), {}, {}, 0
                for line in text.split(b"\n"):
                    if not (words := len(line.split())):
                        continue
                    n_dup += line in seen
                    seen.add(line)
                    if key := _line_key(line):
                        lines[key] = lines.get(key, 0) + words
                        digits.setdefault(key, xxhash.xxh32_intdigest(line.translate(None, _NOT_DIGIT)) - (1 << 31))
                found.append((len(text.translate(None, _SPACE + _CONTINUATION)), len(text.translate(None, _NOT_SYMBOL)),
                              n_dup, xxhash.xxh3_64_intdigest(text) - (1 << 63), list(lines), list(lines.values()),
                              list(digits.values())))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["host"], pa.array(n_words.astype(np.int64)), pa.array(n_repeat.astype(np.int64)),
                 *(pa.array(column, kind) for column, kind in zip(zip(*found), kinds))],
                ["doc_id", "host", "n_words", "n_repeat_words", "word_chars", "n_symbols", "n_dup_lines", "text_key",
                 "lines", "line_words", "line_digits"])

    types = dict(docs.dtypes)
    return docs.select("doc_id", "host", "text").mapInArrow(
        rows, f"doc_id {types['doc_id']}, host {types['host']}, n_words long, n_repeat_words long, word_chars long, "
              "n_symbols long, n_dup_lines long, text_key long, lines array<long>, line_words array<int>, "
              "line_digits array<int>")


def frequent_lines(measured: DataFrame, most_documents: int = MOST_DOCUMENTS,
                   most_share: float = MOST_SHARE) -> DataFrame:
    """(host, line): lines above the limits. Hosts are counted inside the tasks first.

    A line is as long as in the document where it has the fewest words, as others may repeat it.
    """
    once = measured.select("host", "text_key", "lines", "line_words", "line_digits").dropDuplicates(["host", "text_key"])
    holders = (once.select("host", F.explode(F.arrays_zip("lines", "line_words", "line_digits")).alias("own"))
               .groupBy("host", F.col("own.lines").alias("line"), F.col("own.line_digits").alias("digits"))
               .agg(F.count("*").alias("alike"), F.min("own.line_words").alias("words"))
               .groupBy("host", "line")
               .agg(F.sum("alike").alias("holders"), F.max("alike").alias("alike"), F.min("words").alias("words"))
               .where((F.col("alike") > FEW_DOCUMENTS) | (F.col("holders") > min(most_documents, MOST_WITH_LONG_LINE))))
    hosts = measured.groupBy("host").agg(F.count_distinct("text_key").alias("documents"))
    above = lambda count, number, share: (F.col(count) > number) & (F.col(count) > share * F.col("documents"))
    return (holders.withColumnRenamed("host", "host_").join(hosts, F.col("host_").eqNullSafe(F.col("host")))
            .where(above("holders", most_documents, most_share) | above("alike", FEW_DOCUMENTS, FEW_SHARE)
                   | (F.col("words") >= LONG_LINE) & (F.col("holders") > MOST_WITH_LONG_LINE))
            .select("host", "line"))


def removed_lines(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """(doc_id, text_key, removed, words): the lines that a document loses, and how many words they have."""
    lines = measured.select("doc_id", "text_key", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("own"))
    frequent = frequent.select(F.col("host").alias("host_"), "line")
    own = F.struct("line", F.col("own.line_words").alias("words"))
    return (lines.join(frequent, F.col("host").eqNullSafe(F.col("host_")) & (F.col("own.lines") == F.col("line")))
            .groupBy("doc_id", "text_key").agg(F.collect_set(own).alias("own"))
            .select("doc_id", "text_key", F.col("own.line").alias("removed"),
                    F.aggregate("own.words", F.lit(0), lambda sum_, words: sum_ + words).alias("words")))


def judge(docs: DataFrame) -> DataFrame:
    """docs (doc_id, host, text) as one row per document: its counts, removed_words, base_failed and kept."""
    measured = materialised(measure(docs))
    removed = removed_lines(measured, frequent_lines(measured)).select(
        F.col("doc_id").alias("doc_id_"), F.col("text_key").alias("text_key_"), "words")
    base_failed = ((F.col("n_words") < LEAST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    left = F.col("n_words") - F.col("removed_words")
    return (measured.drop("lines", "line_words", "line_digits")
            .join(removed, F.col("doc_id").eqNullSafe(F.col("doc_id_")) & (F.col("text_key") == F.col("text_key_")), "left")
            .withColumn("removed_words", F.coalesce("words", F.lit(0)))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_LEFT * F.col("n_words")))
            .drop("doc_id_", "text_key_", "words", "text_key"))


def without_frequent_lines(docs: DataFrame) -> DataFrame:
    """docs (doc_id, host, text) with its frequent lines taken out of text."""
    measured = materialised(measure(docs))
    removed = removed_lines(measured, frequent_lines(measured)).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
                if gone:
                    gone = set(gone)
                    text = "\n".join(line for line in text.split("\n") if _line_key(line.encode()) not in gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], pa.array(texts, pa.string())],
                                             ["doc_id", "host", "text"])

    docs = docs.select("doc_id", "host", "text")
    return docs.join(removed, "doc_id", "left").mapInArrow(rest, docs.schema)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document; its host is the source it came from."""
    docs = read(spark, sf_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "removed_words")
