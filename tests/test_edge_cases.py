"""Hand-made inputs for the rules the generated tables rarely or never exercise."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import tables
from pyspark.sql import functions as F

from shelfmark.functions.lending import late_fee_rate
from shelfmark.plans import circulation, described, lending, quality, reports

D = dt.date.fromisoformat
TS = dt.datetime.fromisoformat

GENRES = [(1, "Reading Material"), (2, "Art Book"), (3, "Science Book"), (4, "Biography"),
          (5, "Professional Book")]
GENDERS = [(0, "Not Known"), (1, "Male"), (2, "Female"), (9, "Not Applicable")]


def loan(loan_id, instance, user, lent, due, received=None):
    received = received or TS(f"{lent}T12:00:00")
    return (loan_id, instance, user, D(lent) if lent else None, D(due) if due else None, received)


@pytest.mark.parametrize("day,rm,rate", [
    ("2023-05-31", False, 40), ("2023-06-01", False, 30), ("2023-09-29", False, 30),
    ("2023-09-30", False, 20), ("2023-10-02", False, 40), ("2023-07-14", True, 30),
    ("2023-07-15", True, 20), ("2023-12-16", True, 50), ("2023-12-16", False, 20),
    ("2023-12-15", False, 40), ("2023-12-17", True, 50),
])
def test_tariff_cells(spark, day, rm, rate):
    got = spark.range(1).select(late_fee_rate(F.to_date(F.lit(day)), F.lit(rm))).first()[0]
    assert got == rate


def test_author_with_null_country_or_gender_drops_out(spark):
    t = tables(spark, countries=[(1, "Hrvatska", 4000000, 1000.0)], genders=GENDERS,
               authors=[(1, "Ana", "Horvat", D("1970-01-01"), 1, 2),
                        (2, "Ivo", "Barić", D("1971-01-01"), None, 1),
                        (3, "Eva", "Kos", D("1972-01-01"), 1, None),
                        (4, "Jan", "Novak", D("1973-01-01"), 1, 9)])
    rows = {r["author_id"]: r["gender"] for r in reports.author_profiles(t).collect()}
    assert rows == {1: "ŽENSKI", 4: "OSTALO"}


def test_science_book_author_cells(spark):
    t = tables(spark, book_types=GENRES,
               books=[(1, "Fizika", D("2020-01-01"), 3)],
               authors=[(1, "Ana", "Horvat", D("1970-01-01"), None, None),
                        (2, "Ivo", "Barić", D("1971-01-01"), None, None)],
               authorship=[(1, 1, 1, "Main author"), (2, 2, 1, "Co-Author")])
    assert reports.science_book_authors(t).first()["authors"] == "Barić, Ivo.; Horvat, Ana."
    assert described.science_book_main_authors(t).first()["authors"] == "Horvat, A."


def test_december_rows_for_partly_lent_book(spark):
    t = tables(spark, books=[(1, "A", D("2020-01-01"), 1), (2, "B", D("2020-01-01"), 1)],
               book_instances=[(10, 1, None, "C1"), (11, 1, None, "C2"), (20, 2, None, "C3"),
                               (21, 2, None, "C4")],
               book_loans=[loan(1, 10, 5, "2023-12-05", "2023-12-25"),
                           loan(2, 20, 5, "2023-12-07", "2023-12-27"),
                           loan(3, 21, 6, "2023-12-07", "2023-12-27")])
    as_written = sorted(((r["book_id"], r["loan_date"]) for r in
                         reports.december_book_loans(t).collect()), key=str)
    assert as_written == sorted([(1, D("2023-12-05")), (1, None), (2, D("2023-12-07"))],
                                key=str)
    exact = sorted(((r["book_id"], r["loan_date"]) for r in
                    described.december_book_loans_exact(t).collect()), key=str)
    assert exact == sorted([(1, D("2023-12-05")), (2, D("2023-12-07")), (2, D("2023-12-07"))],
                           key=str)


def test_fees_for_one_overdue_loan(spark):
    base = dict(libraries=[(1, "L", 0, 1)], users=[(5, "Ana")],
                book_instances=[(10, 1, 1, "C1")],
                book_loans=[loan(1, 10, 5, "2023-11-20", "2023-12-10")])
    other = tables(spark, books=[(1, "A", D("2020-01-01"), 2)], **base)
    debts = {d: reports.member_debts_by_name(other, d).first()["debt"]
             for d in ("2023-12-10", "2023-12-15", "2023-12-16")}
    assert debts == {"2023-12-10": "ČISTO", "2023-12-15": "200", "2023-12-16": "120"}
    reading = tables(spark, books=[(1, "A", D("2020-01-01"), 1)], **base)
    assert reports.member_debts_by_name(reading, "2023-12-15").first()["debt"] == "200"
    assert described.member_late_fees(reading, "2023-12-15").first()["amount"] == 250


def test_fee_needs_a_branch_and_namesakes_merge(spark):
    t = tables(spark, libraries=[(1, "L", 0, 1)], users=[(5, "Ana"), (6, "Ana")],
               books=[(1, "A", D("2020-01-01"), 2)],
               book_instances=[(10, 1, 1, "C1"), (11, 1, None, "C2")],
               book_loans=[loan(1, 10, 5, "2023-11-20", "2023-12-10"),
                           loan(2, 11, 6, "2023-11-20", "2023-12-10"),
                           loan(3, 10, 6, "2023-11-20", "2023-12-14")])
    assert [tuple(r) for r in reports.member_debts_by_name(t, "2023-12-15").collect()] == \
        [("Ana", "240")]
    per_member = {r["user_id"]: r["amount"] for r in described.member_late_fees(t, "2023-12-15")
                  .collect()}
    assert per_member == {5: 200, 6: 240}


def test_first_and_second_book_ties(spark):
    t = tables(spark, countries=[(1, "X", 1, 1.0)],
               authors=[(1, "Ana", "Horvat", D("1970-01-01"), 1, 1)],
               books=[(1, "B1", D("2020-01-01"), 1), (2, "B2", D("2020-01-01"), 1),
                      (3, "B3", None, 1)],
               authorship=[(1, 1, 1, None), (2, 1, 2, None), (3, 1, 3, None)])
    assert sorted(r["title"] for r in reports.first_book_per_author(t).collect()) == ["B1", "B2"]
    assert reports.second_book_per_author(t).first()["title"] == "B2"


def test_art_books_scalar_subquery_rules(spark):
    base = dict(countries=[(1, "X", 1, 1.0)], authors=[(1, "A", "B", D("1970-01-01"), 1, 1),
                                                        (2, "C", "D", D("1970-01-01"), 1, 1)],
                books=[(1, "Art", D("2020-01-01"), 2)],
                authorship=[(1, 1, 1, None), (2, 2, 1, None)])
    t = tables(spark, book_types=GENRES, **base)
    assert [tuple(r) for r in reports.art_books_by_country(t).collect()] == [("X", 1)]
    upper = tables(spark, book_types=[(2, "ART BOOK")], **base)
    assert reports.art_books_by_country(upper).collect() == []
    assert quality.invalid_book_types(upper).collect() == []
    twice = tables(spark, book_types=GENRES + [(7, "Art Book")], **base)
    with pytest.raises(Exception):
        reports.art_books_by_country(twice).collect()


def test_titles_need_ten_active_loans(spark):
    t = tables(spark, books=[(1, "Nine", D("2020-01-01"), 1), (2, "Ten", D("2020-01-01"), 1)],
               book_instances=[(10, 1, None, "C"), (20, 2, None, "C")],
               book_loans=[loan(i, 10, 1, "2023-12-01", "2023-12-20") for i in range(9)]
               + [loan(100 + i, 20, 1, "2023-12-01", "2023-12-20") for i in range(10)])
    assert [tuple(r) for r in reports.titles_with_active_loans(t).collect()] == [("Ten", 10)]


def test_avg_loans_with_no_books_is_null(spark):
    t = tables(spark, countries=[(1, "X", 1, 1.0), (2, "X", 1, 1.0), (3, "Y", 1, 1.0)])
    rows = {r["country_name"]: r["avg_loans"] for r in reports.avg_loans_by_country(t).collect()}
    assert rows == {"X": None, "Y": None}


def test_wealth_text_ranks_nine_above_ten(spark):
    copies = [(i, 1, None, "C") for i in range(81)] + [(100 + i, 2, None, "C") for i in range(100)]
    t = tables(spark, authors=[(1, "A", "One", D("1970-01-01"), None, None),
                               (2, "B", "Two", D("1970-01-01"), None, None),
                               (3, "C", "Three", D("1970-01-01"), None, None)],
               books=[(1, "B1", None, 1), (2, "B2", None, 1), (3, "B3", None, 1)],
               authorship=[(1, 1, 1, None), (2, 2, 2, None), (3, 3, 3, None)],
               book_instances=copies)
    assert [r["wealth"] for r in reports.richest_authors(t).collect()] == \
        ["€9.00", "€10.00", "€0.00"]
    assert [str(r["wealth"]) for r in described.richest_authors_numeric(t).collect()] == \
        ["10.00", "9.00", "0.00"]


def test_role_and_name_checks(spark):
    t = tables(spark, authorship=[(1, 1, 1, None), (2, 1, 1, "Editor"), (3, 1, 1, "main AUTHOR"),
                                  (4, 1, 1, " Co-Author")],
               genders=[(0, "not known"), (3, "Other"), (4, None)])
    assert sorted(r["authorship_id"] for r in quality.invalid_authorship_roles(t).collect()) == \
        [2, 4]
    assert [r["gender_id"] for r in quality.invalid_gender_names(t).collect()] == [3]


def test_loan_dates_equal_pass(spark):
    t = tables(spark, book_loans=[loan(1, 1, 1, "2023-01-02", "2023-01-02"),
                                  loan(2, 1, 1, "2023-01-02", "2023-01-01"),
                                  loan(3, 1, 1, "2023-01-02", None)])
    assert [r["loan_id"] for r in quality.loan_date_violations(t).collect()] == [2]


def test_null_users_are_never_limited(spark):
    t = tables(spark, book_loans=[loan(i, 1, None, "2023-01-02", "2023-01-20") for i in range(5)])
    assert quality.loan_limit_violations(t).collect() == []


def test_overlong_text_counts_characters_not_bytes(spark):
    t = tables(spark, users=[(1, "č" * 255), (2, "č" * 256), (3, "a" * 255 + "   "),
                             (4, " " + "a" * 255)])
    rows = {r["row_key"]: r["length"] for r in quality.overlong_text_values(t).collect()}
    assert rows == {2: 256, 4: 256}


def test_borrow_due_date_and_limit_order(spark):
    req = [(i, 10, 5, TS(f"2024-02-15T0{i}:00:00")) for i in range(1, 6)]
    req += [(9, 99, 5, TS("2024-02-15T09:00:00")), (9, 99, 5, TS("2024-02-15T09:00:00"))]
    t = tables(spark, users=[(5, "Ana")], book_instances=[(10, 1, 1, "C")],
               books=[(1, "A", None, 1)], borrow_requests=req)
    rows = {r["request_id"]: r for r in lending.borrow_books(t).collect()}
    assert rows[1]["due_date"] == D("2024-03-06")
    assert [rows[i]["loan_id"] for i in range(1, 6)] == [1, 2, 3, None, None]
    assert rows[4]["reason"] == "loan_limit" and rows[9]["reason"] == "loan_limit"
    notice = lending.loan_receipts(t).orderBy("loan_id").first()["notice"]
    assert notice == ("The book is successfully loaned. ID of loan: 1, Start date: 2024-02-15, "
                      "Due date: 2024-03-06")


def test_outstanding_fee_history_counts_strictly_overdue(spark):
    t = tables(spark, book_loans=[loan(1, None, 1, "2023-11-01", "2023-12-05")])
    rows = {r["day"]: (r["overdue_loans"], r["fees"]) for r in
            circulation.outstanding_fee_history(t, "2023-12-04", "2023-12-07").collect()}
    # 2023-12-06 is a Wednesday (40 a day), 2023-12-07 a Thursday.
    assert rows == {D("2023-12-04"): (0, 0), D("2023-12-05"): (0, 0), D("2023-12-06"): (1, 40),
                    D("2023-12-07"): (1, 80)}


def test_later_key_repeats_keeps_the_first(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 5)], "k long, at long")
    got = sorted(tuple(r) for r in quality.later_key_repeats(df, "k", F.col("at")).collect())
    assert got == [(1, 2), (1, 3)]


def test_references_to_a_large_table_are_checked_without_sorting_the_rows(spark):
    """Many rows may name one member; sorting them for the join would take one task's memory."""
    loans = [(n, None, 1 if n < 9 else 7, None, None, None) for n in range(1, 10)]
    t = tables(spark, users=[(1, "Reading room")], book_loans=loans)
    found = quality.orphans(t.book_loans, "user_id", t.users, "user_id")
    assert [row.loan_id for row in found.collect()] == [9]
    assert "ShuffledHashJoin" in found._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()


def test_loans_of_a_shared_account_are_counted_before_they_are_joined(spark):
    """However many loans the account has, no more rows than dates reach the task that joins its requests."""
    loans = tables(spark, book_loans=[loan(n, 1, 1, "2023-01-02", "2023-01-09") for n in range(50)]).book_loans
    days = spark.createDataFrame([(1, D("2023-01-05"), 2), (1, D("2023-01-10"), 1), (2, D("2023-01-05"), 1)],
                                 "user_id long, loan_date date, wanted int")
    found = lending._open_loans(days, loans)
    assert {(r.user_id, str(r.loan_date), r.loans) for r in found.collect()} == {
        (1, "2023-01-05", 50), (1, "2023-01-10", 0), (2, "2023-01-05", 0)}
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
