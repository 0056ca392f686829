"""Spelling variants, source divergence and text quality: brute force, SQL and held-out labels."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import product

import duckdb
import pytest

from shelfmark.llm import quality_model, source_audit, spelling
from shelfmark.oracle import bag_difference

SMALL = {c: c + 32 for c in range(65, 91)}


def _word_counts(rows, slip_every):
    found = Counter()
    for id_, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(SMALL)
            check = zlib.crc32(f"{'' if id_ is None else id_}:{run}".encode())
            at = check % len(run)
            found[run if check % slip_every else run[:at] + run[at + 1:]] += 1
    return found


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts):
    near = {w: [v for v in counts if _one_letter_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spellings_equal_brute_force(spark):
    random.seed(3)
    pool = ["".join(random.choices("abñÉ", k=random.randint(5, 8))) for _ in range(150)] + ["a" * 40, "a" * 41, "ß" * 6]
    texts = [" ".join(random.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=400)) for _ in range(30)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4]), (50, None), (51, ""), (52, "12 ;, 漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = {w: n for w, n in _word_counts(rows, 7).items() if len(w) >= 6 and n >= 5}
    words = spelling.count_words(docs, slip_every=7)
    assert {r.word: r.n for r in words.collect()} == counts
    assert set(map(tuple, spelling.spelling_variants(words).collect())) == _variants(counts)


def test_many_words_that_share_a_half(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 40)
    counts = {"common" + a + b + c: 5 + i for i, (a, b, c) in enumerate(product("abcdefg", repeat=3))}
    counts |= {"commonabc" + x: 5000 for x in "xyz"}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling.spelling_variants(words).collect())) == _variants(counts)


def test_no_words(spark):
    none = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.count_words(none)).collect() == []


def _documents():
    random.seed(4)
    words = ["The", "und", "élan", "naïve-té", "x1y", "ΩMEGA", "漢字", "o", "rare", "Mot"]
    rows = [(lang, f"s{i % k}" if i % 11 else None, " ".join(random.choices(words[i % 3:], k=random.randint(0, 30))))
            for k, lang in ((4, "en"), (3, "fr"), (1, "it"), (2, None)) for i in range(70)]
    return rows + [("en", "empty", None), ("en", "empty", ""), ("few", "a", "one"), ("few", "b", "two"), ("none", "a", None)]


def test_divergence_equals_sql(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_SHARES", 10)       # several blocks
    rows = _documents()
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (lang VARCHAR, source VARCHAR, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    expected = con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall()
    got = source_audit.divergence(docs.select("text", "source", "lang"))
    assert bag_difference(map(tuple, got.collect()), expected) == ""
    assert source_audit.divergence(docs.limit(0)).collect() == []


def test_ties_at_the_end_of_the_list(spark):
    words = " ".join(chr(97 + i) + chr(97 + j) for i in range(12) for j in range(12))
    docs = spark.createDataFrame([("en", "a", words)] * 30 + [("en", "b", "aa")] * 40, "lang string, source string, text string")
    terms = source_audit.divergence(docs).where("part = 'term' AND source = 'a'").orderBy("rank").collect()
    assert [r["item"] for r in terms] == sorted(words.split())[1:51]
    assert len({r.value for r in terms}) == 1


def test_documents_of_all_sources(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = duckdb.sql(source_audit.SOURCE_DIVERGENCE_SQL.replace("FROM documents", f"FROM '{folder}/documents.parquet'")).fetchall()
    assert bag_difference(map(tuple, source_audit.source_divergence(spark, folder).collect()), expected) == ""


def test_pairs_of_inputs_are_summed_in_linear_time():
    import numpy as np
    random = np.random.default_rng(0)
    machine = quality_model.FactorisationMachine(
        0.5, random.normal(size=quality_model.INPUTS), random.normal(size=(quality_model.INPUTS, 3)),
        np.zeros(quality_model.INPUTS), np.ones(quality_model.INPUTS))
    x = np.zeros(quality_model.INPUTS)
    held = random.choice(quality_model.INPUTS, 12, replace=False)
    x[held] = random.normal(size=12)
    pairs = sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in held for j in held if i < j)
    assert machine.margins(x[None, :])[0] == pytest.approx(0.5 + machine.weights @ x + pairs)


def test_quality_of_unseen_texts(spark):
    random.seed(6)
    word = lambda: random.choice("the of and lorem ipsum dolor sit amet magna aliqua".split())
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: random.choice([lambda: " ".join(word() + "###" for _ in range(60)), lambda: "buy now!! " * 30])()
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0) if i % 7 else None) for i in range(400)], "doc_id long, quality int")
    machine = quality_model.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, machine).collect()}
    assert all((scores[i] >= quality_model.GOOD_FROM) == (i % 4 != 0) for i in range(400, 600))
    assert len(scores) == 602 and scores[600] == pytest.approx(scores[601]) and 0 <= scores[600] <= 1


def test_one_kind_of_label(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for label, score in ((1, 1.0), (0, 0.0)):
        machine = quality_model.learn_quality(docs, spark.createDataFrame([(1, label)], "doc_id long, quality int"))
        assert [r.score for r in quality_model.score_quality(docs, machine).collect()] == pytest.approx([score] * 2, abs=1e-9)
    assert quality_model.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert [r.score for r in quality_model.score_quality(docs, None).collect()] == [0.0, 0.0]
