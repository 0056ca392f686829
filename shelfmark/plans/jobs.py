"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs
under their declared schemas and returns the job's result as a lazy
DataFrame; jobs that write also write before returning.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import (admission, circulation, described, editions, estimates, forecast, lending,
                             maintenance, privacy, publishing, quality, reports, returns, search, suggestions)
from shelfmark.session import scratch_path
from shelfmark.sources.catalog import Tables, load_tables, table_glob
from shelfmark.streaming import copies, loans as streams


def over_tables(report: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that computes ``report`` from the tables in a folder."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return report(load_tables(spark, root))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


author_profiles = over_tables(reports.author_profiles)
science_book_authors = over_tables(reports.science_book_authors)
december_book_loans = over_tables(reports.december_book_loans)
top_libraries_by_copies = over_tables(reports.top_libraries_by_copies)
readers_per_title = over_tables(reports.readers_per_title)
active_borrowers = over_tables(reports.active_borrowers)
authors_published_2019_2022 = over_tables(reports.authors_published_between)
art_books_by_country = over_tables(reports.art_books_by_country)
author_genre_loans = over_tables(reports.author_genre_loans)
member_debts_by_name = over_tables(reports.member_debts_by_name)
first_book_per_author = over_tables(reports.first_book_per_author)
second_book_per_author = over_tables(reports.second_book_per_author)
titles_with_active_loans = over_tables(reports.titles_with_active_loans)
avg_loans_by_country = over_tables(reports.avg_loans_by_country)
richest_authors = over_tables(reports.richest_authors)
missing_required_values = over_tables(quality.missing_required_values)
overlong_text_values = over_tables(quality.overlong_text_values)
duplicate_loan_ids = over_tables(quality.duplicate_loan_ids)
orphan_references = over_tables(quality.orphan_references)
invalid_gender_names = over_tables(quality.invalid_gender_names)
invalid_book_types = over_tables(quality.invalid_book_types)
invalid_authorship_roles = over_tables(quality.invalid_authorship_roles)
loan_date_violations = over_tables(quality.loan_date_violations)
loan_limit_violations = over_tables(quality.loan_limit_violations)
data_quality_summary = over_tables(quality.data_quality_summary)
science_book_main_authors = over_tables(described.science_book_main_authors)
december_book_loans_exact = over_tables(described.december_book_loans_exact)
art_books_by_country_authors = over_tables(described.art_books_by_country_authors)
member_late_fees = over_tables(described.member_late_fees)
second_book_per_country = over_tables(described.second_book_per_country)
avg_loans_per_copy_by_country = over_tables(described.avg_loans_per_copy_by_country)
author_cohorts = over_tables(described.author_cohorts)
richest_authors_numeric = over_tables(described.richest_authors_numeric)
library_circulation_summary = over_tables(circulation.library_circulation_summary)
overdue_loan_details = over_tables(circulation.overdue_loan_details)
copies_never_lent = over_tables(circulation.copies_never_lent)
books_without_copies = over_tables(circulation.books_without_copies)
members_without_loans = over_tables(circulation.members_without_loans)
shared_country_names = over_tables(circulation.shared_country_names)
namesake_members = over_tables(circulation.namesake_members)
monthly_loans_by_library = over_tables(circulation.monthly_loans_by_library)
top_titles_per_genre = over_tables(circulation.top_titles_per_genre)
library_genre_mix = over_tables(circulation.library_genre_mix)
author_catalogue_summary = over_tables(circulation.author_catalogue_summary)
loans_by_author_country = over_tables(circulation.loans_by_author_country)
loan_length_profile = over_tables(circulation.loan_length_profile)
member_borrowing_summary = over_tables(circulation.member_borrowing_summary)
fee_rate_calendar = over_tables(circulation.fee_rate_calendar)
late_arriving_loans = over_tables(circulation.late_arriving_loans)
library_outstanding_fees = over_tables(circulation.library_outstanding_fees)
outstanding_fee_history = over_tables(circulation.outstanding_fee_history)
approx_readers_per_title = over_tables(estimates.approx_readers_per_title)
approx_loan_length_quantiles = over_tables(estimates.approx_loan_length_quantiles)
approx_monthly_borrowers_per_library = over_tables(estimates.approx_monthly_borrowers_per_library)
reading_material_flags = over_tables(lending.reading_material_flags)
late_fee_rates = over_tables(lending.late_fee_rates)
loan_receipts = over_tables(lending.loan_receipts)
concurrent_loan_limit = over_tables(admission.concurrent_loan_limit)
member_overdue_aging = over_tables(returns.member_overdue_aging)
copy_turnover_by_genre = over_tables(returns.copy_turnover_by_genre)
library_opening_hours_check = over_tables(returns.library_opening_hours_check)
shelf_availability = over_tables(returns.shelf_availability)
also_borrowed_books = over_tables(suggestions.also_borrowed_books)
purchase_suggestions = over_tables(suggestions.purchase_suggestions)
group_editions = over_tables(editions.group_editions)
forecast_branch_loans = over_tables(forecast.forecast_branch_loans)


# ---------------------------------------------------------------------------
# Jobs that write. Each writes under a fresh folder in the session's shared
# checkpoint location and returns what it wrote.

def borrow_books(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "borrow-books")
    return lending.run_borrow_books(load_tables(spark, root), os.path.join(base, "loans"),
                                    os.path.join(base, "rejected"))


def move_due_dates_off_closures(spark: SparkSession, root: str) -> DataFrame:
    return returns.move_due_dates(load_tables(spark, root), scratch_path(spark, "loans-due-on-open-days"))


def admit_loans(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "admit-loans")
    t = load_tables(spark, root)
    return admission.admit_feed(t, t.book_loans, os.path.join(base, "loans"),
                                os.path.join(base, "quarantine"))


def admit_loans_concurrent(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "admit-loans-concurrent")
    decisions = admission.admit_loans_concurrent(load_tables(spark, root))
    return admission.run_admission(decisions, os.path.join(base, "loans"),
                                   os.path.join(base, "quarantine"))


def settle_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.run_settlement(load_tables(spark, root), scratch_path(spark, "returns-without-loan"))


def anonymise_old_loans(spark: SparkSession, root: str) -> DataFrame:
    return privacy.anonymise_history(load_tables(spark, root), scratch_path(spark, "anonymous"))


def catalogue_search_index(spark: SparkSession, root: str) -> DataFrame:
    return search.write_search_index(load_tables(spark, root), scratch_path(spark, "search-index"))


def load_catalogue(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "catalogue")
    return maintenance.load_catalogue(spark, root, os.path.join(base, "tables"),
                                      os.path.join(base, "quarantine"))


def retype_country_salary(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.retype_country_salary(spark, root, scratch_path(spark, "countries"))


def evolve_authors_columns(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.evolve_authors_columns(spark, root, scratch_path(spark, "authors"))


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    return publishing.publish_reports(load_tables(spark, root), scratch_path(spark, "reports"))


# ---------------------------------------------------------------------------
# Streams, run over the whole feed until it is drained.

def admit_loans_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "admit-loans-stream")
    loans = os.path.join(base, "loans")
    streams.run_to_end(streams.admit_loans_stream(
        spark, table_glob(root, "book_loans"), load_tables(spark, root), loans,
        os.path.join(base, "quarantine"), os.path.join(base, "checkpoint")))
    return streams.read_loan_table(spark, loans)


def borrow_books_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "borrow-books-stream")
    decisions = os.path.join(base, "decisions")
    streams.run_to_end(streams.borrow_books_stream(
        spark, table_glob(root, "borrow_requests"), load_tables(spark, root), decisions,
        os.path.join(base, "loans"), os.path.join(base, "checkpoint")))
    return streams.read_decisions(spark, decisions)


def dedup_loan_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "dedup-loan-feed")
    output = os.path.join(base, "loans")
    streams.run_to_end(streams.dedup_loan_feed_stream(
        spark, table_glob(root, "book_loans"), output, os.path.join(base, "checkpoint")))
    return streams.read_first_loans(spark, output)


def daily_loans_per_library_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "daily-loans")
    output = os.path.join(base, "counts")
    streams.run_to_end(streams.daily_loans_per_library_stream(
        spark, table_glob(root, "book_loans"), load_tables(spark, root), output,
        os.path.join(base, "checkpoint")))
    return streams.read_daily_loans(spark, output)


def copy_status_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "copy-status")
    output = os.path.join(base, "status")
    streams.run_to_end(copies.copy_status_stream(
        spark, table_glob(root, "book_loans"), table_glob(root, "loan_returns"), output,
        os.path.join(base, "checkpoint")))
    return copies.read_copy_status(load_tables(spark, root), output)
