"""Estimates stay within their allowed error of the exact figures."""

from __future__ import annotations

import os

import pytest

from shelfmark.oracle import duckdb_rows
from shelfmark.plans import circulation, estimates, reports
from shelfmark.sources.catalog import load_tables


def _close(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 10 else 0.1 * exact)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_readers_per_title_estimate(spark, root):
    t = load_tables(spark, root)
    exact = {r["title"]: r["reader_count"] for r in reports.readers_per_title(t).collect()}
    got = {r["title"]: r["reader_count"] for r in estimates.approx_readers_per_title(t).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], v) for k, v in exact.items())


def test_monthly_borrowers_estimate(spark, root):
    t = load_tables(spark, root)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in circulation.monthly_loans_by_library(t).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           estimates.approx_monthly_borrowers_per_library(t).collect()}
    assert set(got) == set(exact)
    assert all(got[k][0] == v[0] and _close(got[k][1], v[1]) for k, v in exact.items())


def test_loan_length_quantiles_are_ranked_values(spark, root):
    t = load_tables(spark, root)
    _, rows = duckdb_rows("""
        SELECT b.book_type_id, CAST(bl.due_date - bl.loan_date AS INTEGER)
        FROM book_loans bl JOIN book_instances bi ON bi.instance_id = bl.instance_id
        JOIN books b ON b.book_id = bi.book_id
        JOIN book_types bt ON bt.book_type_id = b.book_type_id
        WHERE bl.loan_date IS NOT NULL AND bl.due_date IS NOT NULL""", root)
    lengths: dict[int, list[int]] = {}
    for genre, days in rows:
        lengths.setdefault(genre, []).append(days)
    got = estimates.approx_loan_length_quantiles(t).collect()
    assert {r["book_type_id"] for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r["book_type_id"]])
        n = len(values)
        assert r["loans"] == n
        for q, value in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - q * n) <= 0.01 * n for rank in ranks)
