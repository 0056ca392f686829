"""Due dates move off closed days, and unmet requests are counted, on small hand-made tables."""

from __future__ import annotations

import os
from datetime import date, datetime

from builders import tables

from shelfmark.plans.returns import move_due_dates, moved_due_dates
from shelfmark.sources.catalog import Tables

DAY = lambda n: date(2024, 1, n)
AT = datetime(2023, 12, 1)


def test_all_loans_are_written_with_open_due_dates(spark, scratch):
    t = tables(
        spark,
        book_instances=[(1, 1, 7, "a"), (2, 1, None, "b")],
        # Overlapping and adjacent closures, one inside another, one the wrong way round, one without a start.
        library_closures=[(1, 7, DAY(3), DAY(9)), (2, 7, DAY(4), DAY(5)), (3, 7, DAY(10), DAY(10)), (4, 7, DAY(12), DAY(12)),
                          (5, 7, DAY(20), DAY(18)), (6, 7, None, DAY(30)), (7, None, DAY(1), DAY(30))],
        book_loans=[(1, 1, 1, AT.date(), DAY(6), AT), (1, 1, 1, AT.date(), DAY(6), AT), (2, 1, 1, AT.date(), DAY(11), AT),
                    (3, 1, 1, AT.date(), DAY(12), AT), (4, 2, 1, AT.date(), DAY(6), AT), (5, 1, 1, AT.date(), None, AT),
                    (6, None, 1, AT.date(), DAY(6), AT), (7, 1, 1, AT.date(), DAY(19), AT)])
    output = os.path.join(scratch, "loans")
    moved = sorted(map(tuple, move_due_dates(t, output).collect()))
    assert moved == [(1, 7, DAY(6), DAY(11)), (1, 7, DAY(6), DAY(11)), (3, 7, DAY(12), DAY(13))]
    written = spark.read.parquet(output)
    assert written.columns == t.book_loans.columns
    due = {r.loan_id: r.due_date for r in written.collect()}
    assert written.count() == 8
    assert due == {1: DAY(11), 2: DAY(11), 3: DAY(13), 4: DAY(6), 5: None, 6: DAY(6), 7: DAY(19)}
    again = Tables(spark, "", {**t.overrides, "book_loans": written})
    assert moved_due_dates(again).isEmpty()
