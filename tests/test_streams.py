"""Streams over a feed split into arrival-ordered files equal the batch jobs, across restarts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.oracle import bag_difference
from shelfmark.plans import admission, lending, quality
from shelfmark.sources.catalog import feed_schema, load_tables, read_table
from shelfmark.streaming import copies, loans as streams

PARTS = 4
ONE_FILE = 1    # bytes: every file makes a micro-batch of its own


def _split(df, order, folder):
    """Write ``df`` as PARTS files in ``folder``, in ``order``, one file per range."""
    ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(*order)))
    for part in range(1, PARTS + 1):
        (ranked.filter(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{part}")))
    return [os.path.join(folder, f"part{p}") for p in range(1, PARTS + 1)]


def _feed_dir(spark, scratch, table, order, upto=PARTS):
    """A folder of Parquet files holding the first ``upto`` parts, named in arrival order."""
    parts = os.path.join(scratch, f"{table}-parts")
    if not os.path.isdir(parts):
        _split(read_table(spark, ROOT[0], table, retype=False), order, parts)
    feed = os.path.join(scratch, f"{table}-feed")
    os.makedirs(feed, exist_ok=True)
    for p in range(1, upto + 1):
        src = os.path.join(parts, f"part{p}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                target = os.path.join(feed, f"{p:03d}.parquet")
                if not os.path.exists(target):
                    with open(os.path.join(src, name), "rb") as a, open(target, "wb") as b:
                        b.write(a.read())
                    # A file stream takes files in modification-time order.
                    os.utime(target, (1_700_000_000 + 60 * p, 1_700_000_000 + 60 * p))
    return feed


ROOT: list[str] = []


@pytest.fixture(scope="module")
def t(spark, data_dir):
    ROOT[:] = [os.path.join(data_dir, "sf0.001")]
    return load_tables(spark, ROOT[0])


LOAN_ORDER = ["received_at", "loan_id", "instance_id", "user_id", "loan_date", "due_date"]


def test_admission_stream_equals_batch_and_survives_restart(spark, t, scratch):
    out, ck = os.path.join(scratch, "loans"), os.path.join(scratch, "ck")
    quarantine = os.path.join(scratch, "quarantine")
    feed = _feed_dir(spark, scratch, "book_loans", LOAN_ORDER, upto=2)
    streams.run_to_end(streams.admit_loans_stream(spark, feed, t, out, quarantine, ck, batch_bytes=ONE_FILE))
    feed = _feed_dir(spark, scratch, "book_loans", LOAN_ORDER, upto=PARTS)
    streams.run_to_end(streams.admit_loans_stream(spark, feed, t, out, quarantine, ck, batch_bytes=ONE_FILE))
    got = [tuple(r) for r in streams.read_loan_table(spark, out).collect()]
    batch = admission.admit_loans(t).filter("accepted").select(*admission.LOAN_COLUMNS)
    assert bag_difference(got, [tuple(r) for r in batch.collect()]) == ""
    rejected = spark.read.parquet(quarantine).count()
    assert rejected + len(got) == t.book_loans.count()


def _forget_last_commit(checkpoint):
    """As if the stream had stopped before its last micro-batch was marked as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in [str(last), f".{last}.crc"]:
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_dedup_stream_keeps_first_rows(spark, t, scratch):
    out, ck = os.path.join(scratch, "dedup"), os.path.join(scratch, "ck-dedup")
    feed = _feed_dir(spark, scratch, "book_loans", LOAN_ORDER)
    streams.run_to_end(streams.dedup_loan_feed_stream(spark, feed, out, ck, batch_bytes=ONE_FILE))
    got = [tuple(r) for r in streams.read_first_loans(spark, out).collect()]
    repeats = [tuple(r) for r in quality.duplicate_loan_ids(t).collect()]
    everything = [tuple(r) for r in t.book_loans.collect()]
    expected = list((Counter(everything) - Counter(repeats)).elements())
    assert bag_difference(got, expected) == ""
    # Replaying the last batch (its commit removed) writes nothing twice.
    _forget_last_commit(ck)
    streams.run_to_end(streams.dedup_loan_feed_stream(spark, feed, out, ck, batch_bytes=ONE_FILE))
    again = [tuple(r) for r in streams.read_first_loans(spark, out).collect()]
    assert bag_difference(again, expected) == ""


def test_daily_counts_stream_equals_batch(spark, t, scratch):
    out, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck-daily")
    feed = _feed_dir(spark, scratch, "book_loans", LOAN_ORDER)
    streams.run_to_end(streams.daily_loans_per_library_stream(spark, feed, t, out, ck, batch_bytes=ONE_FILE))
    got = [tuple(r) for r in streams.read_daily_loans(spark, out).collect()]
    copies = t.book_instances.select("instance_id", "library_id").filter("library_id IS NOT NULL")
    batch = (t.book_loans.join(copies, "instance_id").groupBy("library_id", "loan_date")
             .agg(F.count(F.lit(1)).alias("loans")))
    assert bag_difference(got, [tuple(r) for r in batch.collect()]) == ""


def test_daily_counts_keep_days_together_in_the_state(spark, scratch):
    feed, out, ck = (os.path.join(scratch, part) for part in ["feed", "out", "ck"])
    first = date(1969, 12, 20)    # also days before 1970
    days = [first + timedelta(days=i) for i in range(32)] + [None]
    rows = [(n, 1, None, day, None, None) for n, day in enumerate(days * 2)]
    stored = feed_schema("book_loans")
    instances = spark.createDataFrame([(1, 1, 5, "a")], feed_schema("book_instances"))
    t = load_tables(spark, scratch, book_instances=instances)
    updated = 0
    for part in [rows, rows[:1]]:    # the second one is late
        spark.createDataFrame(part, stored).coalesce(1).write.mode("append").parquet(feed)
        query = streams.daily_loans_per_library_stream(spark, feed, t, out, ck)
        streams.run_to_end(query)
        updated += sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"])
    got = {(r.library_id, r.loan_date): r.loans for r in streams.read_daily_loans(spark, out).collect()}
    assert got == {(5, day): 3 if day == first else 2 for day in days}
    assert updated <= len(days) / 4


def test_borrow_stream_equals_batch_across_restart_and_replay(spark, t, scratch):
    decisions, loans, ck = (os.path.join(scratch, name) for name in ["decisions", "borrowed", "ck-borrow"])
    order, expected = ["requested_at", "request_id"], [tuple(r) for r in lending.borrow_books(t).collect()]
    for upto in [2, PARTS, PARTS]:
        feed = _feed_dir(spark, scratch, "borrow_requests", order, upto=upto)
        streams.run_to_end(streams.borrow_books_stream(spark, feed, t, decisions, loans, ck, batch_bytes=ONE_FILE))
        _forget_last_commit(ck)
    got = [tuple(r) for r in streams.read_decisions(spark, decisions).collect()]
    assert bag_difference(got, expected) == ""
    assert sorted(r.loan_id for r in spark.read.parquet(loans).collect()) == sorted(r[1] for r in expected if r[1])


def test_late_retries_are_ignored(spark, t, scratch):
    feed, decisions, ck = (os.path.join(scratch, name) for name in ["requests", "decisions", "ck-retries"])
    for _ in range(2):
        t.borrow_requests.coalesce(1).write.mode("append").parquet(feed)
        streams.run_to_end(streams.borrow_books_stream(spark, feed, t, decisions, os.path.join(scratch, "lent"), ck))
    got = [tuple(r) for r in streams.read_decisions(spark, decisions).collect()]
    assert bag_difference(got, [tuple(r) for r in lending.borrow_books(t).collect()]) == ""


@pytest.mark.parametrize("name", ["admit_loans", "borrow_books", "copy_status", "dedup_loan_feed", "daily_loans"])
def test_small_files_share_a_micro_batch(spark, t, scratch, name):
    out, other, ck = (os.path.join(scratch, part) for part in ["out", "other", "ck"])
    loans = _feed_dir(spark, scratch, "book_loans", LOAN_ORDER)
    start = {
        "admit_loans": lambda: streams.admit_loans_stream(spark, loans, t, out, other, ck),
        "borrow_books": lambda: streams.borrow_books_stream(
            spark, _feed_dir(spark, scratch, "borrow_requests", ["requested_at", "request_id"]), t, out, other, ck),
        "copy_status": lambda: copies.copy_status_stream(
            spark, loans, _feed_dir(spark, scratch, "loan_returns", ["loan_id", "returned_on"]), out, ck),
        "dedup_loan_feed": lambda: streams.dedup_loan_feed_stream(spark, loans, out, ck),
        "daily_loans": lambda: streams.daily_loans_per_library_stream(spark, loans, t, out, ck),
    }[name]
    streams.run_to_end(start())
    with_rows = spark.read.parquet(out).select("batch_id").distinct().collect()
    assert [row.batch_id for row in with_rows] == [0]


@pytest.mark.parametrize("name", ["borrow_books", "copy_status"])
def test_a_micro_batch_goes_through_the_state_once(spark, t, scratch, name):
    out, other, ck = (os.path.join(scratch, part) for part in ["out", "other", "ck"])
    if name == "borrow_books":
        query = streams.borrow_books_stream(
            spark, _feed_dir(spark, scratch, "borrow_requests", ["requested_at", "request_id"]), t, out, other, ck)
        keys = t.borrow_requests.select("request_id").distinct().count()
    else:
        returns = read_table(spark, ROOT[0], "loan_returns")
        query = copies.copy_status_stream(
            spark, _feed_dir(spark, scratch, "book_loans", LOAN_ORDER),
            _feed_dir(spark, scratch, "loan_returns", ["loan_id", "returned_on"]), out, ck)
        keys = (t.book_loans.select("instance_id").dropna().distinct().count()
                + t.book_loans.select("loan_id").union(returns.select("loan_id")).dropna().distinct().count())
    streams.run_to_end(query)
    updated = [batch["stateOperators"][0]["numRowsUpdated"] for batch in query.recentProgress if batch["stateOperators"]]
    assert sum(updated) == keys
