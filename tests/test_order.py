"""Reports promise an order; the row hash of a result ignores it, so check it here."""

from __future__ import annotations

import os

import pytest

from shelfmark.plans import circulation, described, reports
from shelfmark.sources.catalog import load_tables


ORDERED = [
    (reports.december_book_loans, lambda r: r["title"], False),
    (reports.readers_per_title, lambda r: r["reader_count"], True),
    (reports.top_libraries_by_copies, lambda r: r["copy_count"], True),
    (reports.author_genre_loans, lambda r: (r["author_id"], -r["loan_count"]), False),
    (reports.first_book_per_author, lambda r: r["author_id"], False),
    (reports.second_book_per_author, lambda r: r["author_id"], False),
    (reports.titles_with_active_loans, lambda r: r["active_loans"], True),
    (described.art_books_by_country_authors, lambda r: r["author_count"], True),
    (described.december_book_loans_exact, lambda r: r["title"], False),
    (described.author_cohorts, lambda r: r["decade"], False),
    (described.richest_authors_numeric, lambda r: r["wealth"], True),
    (reports.richest_authors, lambda r: r["wealth"], True),
]


@pytest.mark.parametrize("job,key,descending", ORDERED, ids=[j.__name__ for j, _, _ in ORDERED])
def test_report_order(spark, data_dir, job, key, descending):
    rows = job(load_tables(spark, os.path.join(data_dir, "sf0.01"))).collect()
    keys = [key(r) for r in rows]
    assert keys == sorted(keys, reverse=descending)


def test_member_debts_names_sorted_with_nulls_first(spark, data_dir):
    rows = reports.member_debts_by_name(load_tables(spark, os.path.join(data_dir, "odd"))).collect()
    names = [r["user_name"] for r in rows]
    non_null = [n for n in names if n is not None]
    assert non_null == sorted(non_null)
    assert names.count(None) <= 1
    assert None not in names[1:]


def test_circulation_has_every_branch(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = circulation.library_circulation_summary(t).collect()
    assert len(rows) == t.libraries.count()
