"""Editions, catalogue search, anonymised history and forecasts, on small hand-made tables."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from builders import tables

from shelfmark.oracle import bag_difference
from shelfmark.plans.editions import group_editions
from shelfmark.plans.forecast import forecast_branch_loans
from shelfmark.plans.privacy import anonymise_history
from shelfmark.plans.search import search_catalogue, write_search_index
from shelfmark.sources.catalog import load_tables

AT = datetime(2023, 1, 1)


def test_editions_are_joined_through_shared_authors(spark):
    titles = {9: "The  Sea", 4: "the sea ", 7: " THE SEA", 5: "The Sea", 6: "The Séa", 3: "The Sea", 2: None, 1: None}
    t = tables(spark, books=[(i, title, None, None) for i, title in titles.items()],
               # 9 and 4 share author 1, 4 and 7 author 2; 5 has another author, 3 none, 6 another title.
               authorship=[(1, 1, 9, None), (2, 1, 4, None), (3, 2, 4, "Editor"), (4, 2, 7, None), (5, 2, 7, None),
                           (6, 3, 5, None), (7, 1, 6, None), (8, None, 3, None), (9, None, 9, None), (10, 1, 2, None),
                           (11, 1, 1, None), (12, 1, 99, None), (13, 1, None, None)])
    assert dict(map(tuple, group_editions(t).collect())) == {9: 4, 4: 4, 7: 4, 5: 5, 6: 6, 3: 3, 2: 2, 1: 1}


def test_search_ignores_case_and_accents(spark, scratch):
    index = os.path.join(scratch, "index")
    t = tables(spark, books=[(1, "Đačka knjiga, 2. dio", None, None), (2, "O ničemu", None, None), (3, None, None, None)],
               authors=[(1, "Ana", "O'ČERAN", None, None, None), (2, "한글", None, None, None, None)],
               authorship=[(1, 1, 1, None), (2, 1, 1, None), (3, 2, 2, None), (4, 1, 3, None), (5, 1, 99, None), (6, 9, 2, None)])
    got = [tuple(r) for r in write_search_index(t, index).collect()]
    titled = [("đacka", 1), ("knjiga", 1), ("2", 1), ("dio", 1), ("nicemu", 2)]
    named = [("ana", 1), ("o", 1), ("ceran", 1), ("ana", 3), ("o", 3), ("ceran", 3), ("한글", 2)]
    expected = [(*w, True, False) for w in [*titled, ("o", 2)]] + [(*w, False, True) for w in named]
    assert bag_difference(got, expected) == ""
    find = lambda text: sorted(r.book_id for r in search_catalogue(spark, index, text).collect())
    assert find("Čeran, KNJIGA knjiga") == [1]
    assert find("o") == [1, 2, 3]
    assert find("한글") == [2]
    assert find("knjiga nicemu") == find(" - ") == find("") == []


def test_old_loans_lose_their_member_once(spark, scratch):
    lent, last = date(2023, 9, 1), date(2023, 9, 16)
    loan = lambda loan_id, day=lent, user=5: (loan_id, 1, user, day, None, AT)
    noon = datetime(2023, 9, 16, 12)
    t = tables(spark,
               book_loans=[loan(1), loan(1), loan(1, last + timedelta(1)), loan(2), loan(3), loan(4), loan(5), loan(6, user=None)],
               loan_returns=[(1, last), (1, date(2024, 1, 1)), (2, last + timedelta(1)), (3, None), (3, lent - timedelta(1)),
                             (4, lent), (4, lent - timedelta(9)), (6, lent)],
               borrow_requests=[(1, 1, 5, noon), (2, 1, 5, noon + timedelta(1)), (2, 1, 5, noon + timedelta(1))])
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    got = [tuple(r) for r in anonymise_history(t, first).collect()]
    expected = [loan(1, user=None), loan(1, user=None), loan(1, last + timedelta(1)), loan(2), loan(3), loan(4, user=None),
                loan(5), loan(6, user=None)]
    assert bag_difference(got, expected) == ""
    t = load_tables(spark, first, loan_returns=t.get("loan_returns"))
    assert [r.user_id for r in t.borrow_requests.orderBy("request_id").collect()] == [None, 5, 5]
    assert bag_difference([tuple(r) for r in anonymise_history(t, second).collect()], expected) == ""


def test_forecast_rests_on_known_loans_and_beats_repeating_them(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = forecast_branch_loans(t).collect()
    assert len(rows) == 30 * t.libraries.count()
    days = [tuple(r) for r in t.book_loans.filter("received_at < '2024-06-01'").join(t.book_instances, "instance_id")
            .groupBy("library_id", "loan_date").count().collect()]
    before = {(library, day): n for library, day, n in days}
    repeated = sum(abs(before.get((r.library_id, r.day - timedelta(35)), 0) - r.actual_loans) for r in rows)
    assert sum(abs(r.expected_loans - r.actual_loans) for r in rows) <= 0.9 * repeated
    known = load_tables(spark, t.root, book_loans=t.book_loans.filter("loan_date < '2024-06-01' AND received_at < '2024-06-01'"))
    expected = lambda found: [(r.library_id, r.day, r.expected_loans) for r in found]
    assert bag_difference(expected(forecast_branch_loans(known).collect()), expected(rows)) == ""


def test_forecast_without_loans_is_zero(spark):
    rows = forecast_branch_loans(tables(spark, libraries=[(1, "A", 0, 1)])).collect()
    assert {(r.expected_loans, r.actual_loans) for r in rows} == {(0.0, 0)} and len(rows) == 30
