"""Set-based admission equals inserting rows one at a time."""

from __future__ import annotations

import datetime as dt
import os

import models
import pytest
from builders import tables

from shelfmark.operators import admission as rounds
from shelfmark.oracle import bag_difference
from shelfmark.plans import admission
from shelfmark.sources.batches import read_batches
from shelfmark.sources.catalog import feed_schema, load_tables

D = dt.date.fromisoformat


def _inputs(t):
    rows = [r.asDict() for r in t.book_loans.collect()]
    copies = {r[0] for r in t.book_instances.select("instance_id").collect()}
    users = {r[0] for r in t.users.select("user_id").collect()}
    return rows, copies, users


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(params=["in rounds", "in one pass"])
def way(request, monkeypatch):
    """Contested loans are decided in rounds to the end, or all at once."""
    if request.param == "in rounds":
        monkeypatch.setattr(rounds, "ONE_PASS_ROWS", 0)


def test_lifetime_admission_matches_model(small, way):
    rows, copies, users = _inputs(small)
    got = [tuple(r) for r in admission.admit_loans(small).collect()]
    assert bag_difference(got, models.admit(rows, copies, users)) == ""


def test_concurrent_admission_matches_model(small, way):
    rows, copies, users = _inputs(small)
    got = [tuple(r) for r in admission.admit_loans_concurrent(small).collect()]
    assert bag_difference(got, models.admit(rows, copies, users, concurrent=True)) == ""


def test_open_loan_limit_matches_model(small):
    rows, _, _ = _inputs(small)
    got = [tuple(r) for r in admission.concurrent_loan_limit(small).collect()]
    assert bag_difference(got, models.concurrent_rejections(rows)) == ""


def test_busy_members_match_model(small, way, monkeypatch):
    # Every member counts as busy, so the fold gets only a few of their loans per loan date.
    monkeypatch.setattr(rounds, "BUSY_ROWS", 0)
    rows, copies, users = _inputs(small)
    got = [tuple(r) for r in admission.admit_loans_concurrent(small).collect()]
    assert bag_difference(got, models.admit(rows, copies, users, concurrent=True)) == ""


@pytest.mark.parametrize("job", [admission.admit_loans, admission.admit_loans_concurrent])
def test_whole_loans_are_not_regrouped_by_loan_id(spark, small, job, capsys):
    # Loan ids are compared beforehand, on rows that share one; the feed with all its columns stays out of it.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        job(small).explain()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    plan = capsys.readouterr().out
    assert "hashpartitioning(" in plan and "hashpartitioning(loan_id" not in plan


def _loan(loan_id, user, lent, due, minute, instance=1):
    return (loan_id, instance, user, D(lent) if lent else None, D(due) if due else None,
            dt.datetime(2023, 1, 1, 0, minute))


CASES = {
    # Member 5 has two loans, sends an invalid one, then two valid ones.
    "quota_spent_only_by_accepted": [
        _loan(1, 5, "2023-01-01", "2023-01-21", 1), _loan(2, 5, "2023-01-01", "2023-01-21", 2),
        _loan(3, 5, "2023-01-02", "2023-01-01", 3), _loan(4, 5, "2023-01-02", "2023-01-22", 4),
        _loan(5, 5, "2023-01-02", "2023-01-22", 5)],
    # Loan ids reused across members, so acceptance couples members.
    "shared_ids_across_members": [
        _loan(1, 5, "2023-01-01", "2023-01-21", 1), _loan(1, 6, "2023-01-01", "2023-01-21", 2),
        _loan(2, 6, "2023-01-01", "2023-01-21", 3), _loan(3, 6, "2023-01-01", "2023-01-21", 4),
        _loan(4, 6, "2023-01-01", "2023-01-21", 5), _loan(4, 5, "2023-01-01", "2023-01-21", 6),
        _loan(5, 5, "2023-01-01", "2023-01-21", 7), _loan(5, 7, "2023-01-01", "2023-01-21", 8),
        _loan(6, None, "2023-01-01", "2023-01-21", 9), _loan(6, None, "2023-01-01", None, 10),
        _loan(7, 7, "2023-01-01", None, 11), _loan(7, 7, "2023-01-01", "2023-01-21", 12)],
    # Three long-expired loans, then a new one.
    "expired_loans": [
        _loan(1, 5, "2023-01-01", "2023-01-05", 1), _loan(2, 5, "2023-01-02", "2023-01-05", 2),
        _loan(3, 5, "2023-01-03", "2023-01-05", 3), _loan(4, 5, "2023-03-01", "2023-03-21", 4)],
    # Identical repeated rows and NULL members.
    "repeats": [_loan(1, 5, "2023-01-01", "2023-01-21", 1)] * 3
    + [_loan(2, None, "2023-01-01", "2023-01-21", 2)] * 5
    + [_loan(9, 8, "2023-01-01", "2023-01-21", 3, instance=99)],
}


@pytest.mark.parametrize("concurrent", [False, True])
@pytest.mark.parametrize("case", sorted(CASES))
def test_hand_made_feeds(spark, case, concurrent, way):
    feed = CASES[case]
    t = tables(spark, users=[(5, "A"), (6, "B"), (7, "C"), (8, "D")],
               book_instances=[(1, 1, 1, "C")], book_loans=feed)
    job = admission.admit_loans_concurrent if concurrent else admission.admit_loans
    got = [tuple(r) for r in job(t).collect()]
    rows = [dict(zip(models.LOAN_COLUMNS, r)) for r in feed]
    assert bag_difference(got, models.admit(rows, {1}, {5, 6, 7, 8}, concurrent=concurrent)) == ""


def test_lifetime_and_open_limits_differ_on_expired_loans(spark):
    t = tables(spark, users=[(5, "A")], book_instances=[(1, 1, 1, "C")],
               book_loans=CASES["expired_loans"])
    lifetime = {r["loan_id"]: r["reason"] for r in admission.admit_loans(t).collect()}
    concurrent = {r["loan_id"]: r["reason"] for r in admission.admit_loans_concurrent(t).collect()}
    assert lifetime[4] == "loan_limit" and concurrent[4] is None
    assert admission.concurrent_loan_limit(t).collect() == []


def test_whole_loans_are_not_sorted_by_member(small, capsys):
    admission.admit_loans(small).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [user_id" in plan and "SortMergeJoin [user_id" not in plan


def test_an_empty_loan_table_costs_no_search(spark, small, scratch, capsys):
    prior = read_batches(spark, f"{scratch}/loans", feed_schema("book_loans"))
    prior.join(small.book_loans, "loan_id", "left_semi").explain()
    assert "Join" not in capsys.readouterr().out
    assert prior.schema == feed_schema("book_loans") and prior.isEmpty()


def test_continuing_from_prior_loans_equals_one_run(spark, small):
    rows = small.book_loans.orderBy("received_at", "loan_id").collect()
    half = len(rows) // 2
    cut = rows[half]["received_at"]
    first = small.book_loans.filter(small.book_loans.received_at < cut)
    second = small.book_loans.filter(small.book_loans.received_at >= cut)
    d1 = admission.admit_loans(small, feed=first)
    prior = d1.filter("accepted").select(*admission.LOAN_COLUMNS)
    d2 = admission.admit_loans(small, feed=second, prior=prior)
    both = [tuple(r) for r in d1.unionByName(d2).collect()]
    whole = [tuple(r) for r in admission.admit_loans(small).collect()]
    assert bag_difference(both, whole) == ""


def test_member_holding_most_rows(spark, way):
    # One member sends most of the feed, many rows per loan date, some reusing loan ids
    # and some due long after; another member shares a few of those ids. Rows arrive in
    # loan-date order except every seventh, which arrives a few days late.
    start = dt.datetime(2023, 3, 1, 8, 0)
    feed = []
    for i in range(240):
        lent = start.date() + dt.timedelta(days=i // 20)
        due = lent + dt.timedelta(days=40 if i % 17 == 0 else 3 + i % 5)
        arrived = start + dt.timedelta(days=i // 20 + (3 if i % 7 == 0 else 0), minutes=i)
        feed.append((i if i % 23 else i - 1, 1, 5, lent, due, arrived))
    for i in range(0, 240, 31):
        feed.append((i, 1, 6, D("2023-03-02"), D("2023-03-09"), start + dt.timedelta(hours=30)))
    t = tables(spark, users=[(5, "A"), (6, "B")], book_instances=[(1, 1, 1, "C")],
               book_loans=feed)
    rows = [dict(zip(models.LOAN_COLUMNS, r)) for r in feed]
    for concurrent in (False, True):
        job = admission.admit_loans_concurrent if concurrent else admission.admit_loans
        got = [tuple(r) for r in job(t).collect()]
        expected = models.admit(rows, {1}, {5, 6}, concurrent=concurrent)
        assert bag_difference(got, expected) == ""
    got = [tuple(r) for r in admission.concurrent_loan_limit(t).collect()]
    assert bag_difference(got, models.concurrent_rejections(rows)) == ""
