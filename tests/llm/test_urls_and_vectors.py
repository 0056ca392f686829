"""URL verdicts and nearest neighbours on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from shelfmark.llm import url_filter, vector_search


def test_longest_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/1?a=/", "https://m.example.com/en/", "http://example.com/fr", "x://a.net/es/#z", "http://a.com",
            None, "no scheme", "http://badexample.com/en/", "http://net/fr/x"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/"), 1: ("m.example.com", "/en/", "example.com/en/"),
                   2: ("example.com", "/fr", "com/"), 3: ("a.net", "/es/", "net/es/"), 4: ("a.com", "", None), 5: ("", "", None),
                   6: ("", "", None), 7: ("badexample.com", "/en/", "com/"), 8: ("net", "/fr/x", "net/fr/")}
    assert {r.verdict for r in rows} == {"allow", "block"}


def test_trees_learn_from_ruled_urls(spark):
    url = lambda i, ruled: (f"http://shop-{i}-win-{i * 7}.{'bad' if ruled else 'org'}/p/{i}?a={i}&b=1" if i % 2
                            else f"http://news.{'good' if ruled else 'org'}/story/text")
    docs = spark.createDataFrame([(i, url(i, i < 300)) for i in range(400)], "page_id long, url string")
    rows = url_filter.judge_urls(docs, (("block", "bad/"), ("allow", "good/"))).where("page_id >= 300").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows) >= 90
    assert all(r.rule is None for r in rows)


def test_neighbours(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    x = (centres[random.integers(40, size=8000)] + 0.3 * random.normal(size=(8000, 16))).astype(np.float32)
    x[5000:5600] = x[5000]      # many equal vectors: ties go to small ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    lists = {}
    for r in found:
        lists.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(x[r.query_id].astype(float) @ x[r.vec_id].astype(float)), abs=1e-9)
    assert set(lists) == set(range(0, 8000, 20)) and all(len(v) == 20 for v in lists.values())
    hits = 0
    for q in lists:
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(8000), -np.round(scores, 9)))[:20]) & set(lists[q]))
    assert hits >= 0.9 * 20 * len(lists)


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3)]
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors).count() == 0
