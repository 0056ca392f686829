"""Group the spelling variants of words: each rare spelling points to a far more frequent one next to it.

Two words are near if one letter put in, left out or replaced turns one into the
other. Near words are found with a bit-sliced index: for a position and a letter
it has one bit for each word with that letter there. A word is compared with all
words of the index at once, letter by letter, while four bit sets say which of
them agree so far, and which agree but for one letter replaced, left out or put
in; for the last two, later letters are looked up one position further on.

Words that are near share their first or their second half, so only words that
have a half in common meet in an index.

Defined cases: null and empty texts have no words; rows are told apart by their
content alone, so repeated rows count again; a null id is read as empty; of
equally frequent near words the first in code-point order is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.common import materialised, read

RUN = r"[A-Za-zÀ-ÿ]+"

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5

# A word is a variant of a near one that is at least so many times as frequent.
TIMES_AS_FREQUENT = 5

# One in so many different words of a document loses a letter, so that rare spellings exist to be found.
SLIP_EVERY = 199

# Words that one index holds, about.
INDEX_WORDS = 4096


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES,
                slip_every: int = SLIP_EVERY) -> DataFrame:
    """docs (doc_id, text) as (word, n): runs of letters, A-Z in lower case.

    Where a checksum of id and run is divisible by slip_every, a letter that the checksum picks is left out.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("run"))
    id_ = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    runs = runs.select("run", F.crc32(F.concat(id_, F.lit(":"), "run")).alias("sum"))
    gap = (F.col("sum") % F.length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), gap), F.substr("run", gap + 2))
    word = F.when(F.col("sum") % slip_every == 0, slipped).otherwise(F.col("run"))
    return (runs.select(word.alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_occurrences))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and one row of letters per word, numbered from 1; 0 follows the last."""
    lengths = np.array([len(word) for word in words])
    codes = np.zeros((len(words), lengths.max() + 2), np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    known = np.unique(codes)
    return lengths, np.searchsorted(known, codes)


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of the given different words that are one letter apart, both ways round."""
    lengths, codes = _letters(words)
    size = -(-len(words) // 64) * 64

    def bits(which: np.ndarray) -> np.ndarray:
        """Rows of booleans, one per word, packed into 64-bit numbers."""
        padded = np.zeros((*which.shape[:-1], size), bool)
        padded[..., :len(words)] = which
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    letters = np.arange(codes.max() + 1)
    index_at = lambda position: bits(codes[:, position] == letters[:, None])
    long_enough = [bits(lengths > position) for position in range(codes.shape[1])]
    of_length = {length: bits(lengths == length) for length in range(lengths.min() - 1, lengths.max() + 2)}

    same = np.repeat(bits(np.ones(len(words), bool))[None, :], len(words), axis=0)
    replaced, left_out = np.zeros_like(same), np.zeros_like(same)
    put_in = same & long_enough[0]
    before, here, after = np.zeros_like(index_at(0)), index_at(0), index_at(1)
    found = []
    for position in range(lengths.max()):
        letter = codes[:, position]
        here_too = here[letter]
        replaced = replaced & here_too | same & ~here_too & long_enough[position]
        left_out = left_out & before[letter] | same
        same = same & here_too
        put_in = put_in & after[letter] | same & long_enough[position + 1]
        ended = np.flatnonzero(lengths == position + 1)
        if len(ended):
            near = (replaced[ended] & of_length[position + 1] | left_out[ended] & of_length[position]
                    | put_in[ended] & of_length[position + 2])
            some = near.any(axis=1)
            row, other = np.nonzero(np.unpackbits(near[some].view(np.uint8), axis=1, bitorder="little"))
            found.append((ended[some][row], other))
        if position + 2 < codes.shape[1]:
            before, here, after = here, after, index_at(position + 2)
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_in_index(words: pa.Table) -> pa.Table:
    spelled, row = np.unique(words["word"].to_numpy(), return_index=True)
    a, b = near_words(spelled.tolist())
    return pa.table({"word": pa.array(spelled[a], pa.string()), "near": pa.array(spelled[b], pa.string()),
                     "near_n": words["n"].to_numpy()[row][b]})


def near_pairs(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """words (word, n), each of at least so many letters, as (word, near, near_n), both ways round.

    The shorter word of a pair is cut in two. Words are dealt by what they would
    share in either half; where very many share one, every two blocks of them meet.
    """
    length = F.length("word")
    halves = []
    for shorter in (length, length - 1):
        head = F.floor(shorter / 2).cast("int")
        halves += [F.struct(shorter.alias("letters"), F.xxhash64(F.lit("first"), F.substr("word", F.lit(1), head)).alias("half")),
                   F.struct(shorter.alias("letters"), F.xxhash64(F.lit("second"), F.substr("word", head - shorter)).alias("half"))]
    dealt = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    dealt = dealt.where(F.col("letters") >= least_letters)
    shared = dealt.groupBy("letters", "half").agg(F.count("*").alias("words")).where("words > 1")
    indexes = words.count() * 4 // INDEX_WORDS + 1
    blocks = F.ceil(F.col("words") / INDEX_WORDS)
    own = F.pmod(F.xxhash64("word"), blocks)
    return (dealt.join(shared, ["letters", "half"])
            .select("word", "n", "letters", "half", own.alias("own"),
                    F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
            .select("word", "n", "letters", F.pmod(F.xxhash64("half", F.least("own", "other"), F.greatest("own", "other")),
                                                   F.lit(indexes)).alias("index"))
            .groupBy("letters", "index").applyInArrow(_near_in_index, "word string, near string, near_n long")
            .dropDuplicates(["word", "near"]))


def last_forms(forms: DataFrame) -> DataFrame:
    """forms (word, form), without circles, as (word, root): where the forms of forms end.

    Each round doubles how many steps are followed at once.
    """
    roots = materialised(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = materialised(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                        F.col("further").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS,
                      times_as_frequent: int = TIMES_AS_FREQUENT) -> DataFrame:
    """words (word, n) with form and form_n, the frequent near word that each is a variant of, root and n_near."""
    words = materialised(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rare"), F.col("near").alias("near"))).alias("best")
    near = near_pairs(words, least_letters).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rare") >= times_as_frequent * F.col("n")
    judged = materialised(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rare")).alias("form_n")))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frequent words of all documents with the spelling that each is a variant of."""
    return spelling_variants(count_words(read(spark, sf_dir, "documents")))
