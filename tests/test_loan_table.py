"""A loan table filled run by run: earlier loans count, nothing is lost or admitted twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import tables
from models import borrow

from shelfmark.plans import admission, lending
from shelfmark.sources.batches import read_batches
from shelfmark.sources.catalog import SCHEMAS, feed_schema, load_tables
from shelfmark.streaming import loans as streams

DAY = dt.date(2023, 5, 2)


def _loan(loan_id, user_id=1):
    return (loan_id, 1, user_id, DAY, DAY + dt.timedelta(20), dt.datetime(2023, 5, 2, 12, loan_id))


def _admitted(spark, path):
    return sorted(r.loan_id for r in read_batches(spark, path, feed_schema("book_loans")).collect())


def test_feeds_admitted_in_turn_equal_one_run(spark, scratch):
    t = tables(spark, users=[(1, "Ana"), (2, "Ivo")], book_instances=[(1, None, None, "A")])
    feed = [_loan(1), _loan(1), _loan(2), _loan(3), _loan(4), _loan(5, user_id=2)]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["book_loans"])
    for cut in (1, 3):      # the first cut falls between two identical rows
        paths = [os.path.join(scratch, f"{cut}-{name}") for name in ("loans", "quarantine")]
        admission.admit_feed(t, frame(feed[:cut]), *paths)
        admission.admit_feed(t, frame(feed[cut:]), *paths)
        assert _admitted(spark, paths[0]) == [1, 2, 3, 5]
        rejected = streams.read_batches(spark, paths[1], feed_schema("book_loans"))
        assert sorted(r.loan_id for r in rejected.collect()) == [1, 4]


def test_stream_continues_a_table_filled_in_batch(spark, scratch):
    t = tables(spark, users=[(1, "Ana")], book_instances=[(1, None, None, "A")])
    loans, quarantine, feed = (os.path.join(scratch, name) for name in ("loans", "quarantine", "feed"))
    admission.admit_feed(t, spark.createDataFrame([_loan(1), _loan(2)], SCHEMAS["book_loans"]), loans, quarantine)
    spark.createDataFrame([_loan(2), _loan(3), _loan(4)], SCHEMAS["book_loans"]).coalesce(1).write.parquet(feed)
    streams.run_to_end(streams.admit_loans_stream(spark, feed, t, loans, quarantine, os.path.join(scratch, "c")))
    assert _admitted(spark, loans) == [1, 2, 3]
    # The same checkpoint goes on; a new one would overwrite what the first stream admitted.
    streams.run_to_end(streams.admit_loans_stream(spark, feed, t, loans, quarantine, os.path.join(scratch, "c")))
    with pytest.raises(ValueError):
        streams.admit_loans_stream(spark, feed, t, loans, quarantine, os.path.join(scratch, "new"))
    assert _admitted(spark, loans) == [1, 2, 3]


def test_borrowing_writes_loans_and_rejects(spark, scratch):
    at = dt.datetime(2023, 5, 2, 12)
    t = tables(spark, users=[(1, "Ana")], book_instances=[(1, None, None, "A")],
               borrow_requests=[(i, 1, 1, at + dt.timedelta(minutes=i)) for i in range(5)])
    loans, rejected = os.path.join(scratch, "loans"), os.path.join(scratch, "rejected")
    lending.run_borrow_books(t, loans, rejected)
    assert sorted(r.loan_id for r in spark.read.parquet(loans).collect()) == [1, 2, 3]
    assert {(r.request_id, r.reason) for r in spark.read.parquet(rejected).collect()} == {
        (3, "loan_limit"), (4, "loan_limit")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_borrowing_against_loans_matches_model(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    rows = lambda df: [r.asDict() for r in df.collect()]
    ids = lambda df, key: {r[key] for r in df.collect()}
    expected = borrow(rows(t.borrow_requests), rows(t.book_loans), ids(t.book_instances, "instance_id"),
                      ids(t.users, "user_id"))
    got = lending.borrow_against_loans(t, t.book_loans).select("request_id", "loan_id", "reason").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_borrowing_counts_loans_in_the_table(spark, scratch):
    at = dt.datetime(2023, 5, 2, 12)
    later = at + dt.timedelta(days=21)
    t = tables(spark, users=[(1, "Ana")], book_instances=[(1, None, None, "A")],
               borrow_requests=[(1, 1, 1, at), (2, 1, 1, at), (3, 9, 1, at), (4, 1, 1, later)])
    loans, rejected = os.path.join(scratch, "loans"), os.path.join(scratch, "rejected")
    admission.admit_feed(t, spark.createDataFrame([_loan(7), _loan(8)], SCHEMAS["book_loans"]), loans,
                         os.path.join(scratch, "quarantine"))
    decisions = lending.borrow_into(t, loans, rejected)
    assert {(r.request_id, r.loan_id, r.reason) for r in decisions.collect()} == {
        (1, 9, None), (2, None, "loan_limit"), (3, None, "loan_limit"), (4, 12, None)}
    assert _admitted(spark, loans) == [7, 8, 9, 12]
    assert spark.read.parquet(rejected).count() == 2
