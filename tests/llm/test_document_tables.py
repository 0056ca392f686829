"""Corpus queries over the smallest given tables, every column against plain Python or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from shelfmark.llm import (language_id, line_frequency, mixing, ngram_join, quality_model, secret_scan, substring_dedup,
                           toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_line_counts(spark, folder, documents):
    for r in line_frequency.judged_documents(spark, folder).collect():
        text = documents[r.doc_id].text or ""
        words, windows = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        again = len({j for ks in windows.values() if len(ks) > 1 for k in ks for j in range(k, k + 8)})
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 20 or 100 * again > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), again, failed)
        assert not (failed and r.kept)


def test_repeated_passages(spark, folder, documents):
    words = {i: WORD.findall(r.text or "") for i, r in documents.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    expected = set()
    for i, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(k, k + 13)}
        rest = " ".join(w for j, w in enumerate(own) if j not in gone)
        expected.add((i, len(own), len(gone), hashlib.sha256(rest.encode()).hexdigest()))
    assert set(map(tuple, substring_dedup.deduplicated_documents(spark, folder).collect())) == expected


def test_secrets(spark, folder, documents):
    rules = [(r.kind, re.compile(r.regex), r.group, r.least) for r in secret_scan.BASE_RULES]
    for r in secret_scan.secret_spans(spark, folder).collect():
        text = documents[r.doc_id].text or ""
        spans = sorted((m.start(), place, kind, m.end()) for place, (kind, regex, group, least) in enumerate(rules)
                       for m in regex.finditer(text) if len(m[group]) >= least)
        named = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        count = Counter(kind for _, _, kind, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (
            count["assign"], count["access"], count["hex"], hashlib.sha256(",".join(named).encode()).hexdigest())
        assert set(named) <= set(r.spans.split(","))


def test_mix(spark, folder, documents):
    rows = mixing.mixed_sources(spark, folder).collect()
    source = lambda r: documents[r.doc_id].source
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(documents[r.doc_id].text or "")) and r.taken <= 3 * r["size"]
        sizes[source(r)] += r["size"]
        taken[source(r)] += r.taken
        targets[source(r)] = r.target
    assert len(rows) == len(documents) and all(r.source_size == sizes[source(r)] for r in rows)
    level = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    free = [targets[s] / level[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6]
    assert max(free) == pytest.approx(min(free))
    assert sum(abs(taken[s] - targets[s]) for s in sizes) < 0.2 * sum(sizes.values())


@pytest.mark.parametrize("query,divisor,rest,label", [
    (language_id.document_languages, 5, 0, None), (toxicity.scored_documents, 3, 1, "toxic"),
    (quality_model.document_quality, 4, 2, "quality")])
def test_held_out_documents(spark, data_dir, query, divisor, rest, label):
    folder = f"{data_dir}/sf0.01"
    rows = {r.doc_id: r for r in query(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % divisor == rest) and 0 <= r.score <= 1 for i, r in rows.items())
    if label:
        assert all(r.predicted == int(r.score >= 0.7) for r in rows.values())
        truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r[label] is not None}
        right = [rows[i].predicted == value for i, value in truth.items() if rows[i].held_out]
    else:
        truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()
        right = [rows[r.doc_id].lang_pred == r.lang for r in truth if r.lang and rows[r.doc_id].held_out]
    assert sum(right) >= 0.93 * len(right)


def test_pipeline_keeps_clean_documents(spark, folder, documents):
    groups = {r.component_id for r in ngram_join.near_duplicates(spark, folder).collect()}
    packed = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert found <= groups and len(found) > 0.5 * len(groups)
