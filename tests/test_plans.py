"""Physical plans stay on the JVM, push filters into the scan and build no cross products."""

from __future__ import annotations

import os

import pytest

from shelfmark.plans import admission, circulation, described, lending, quality, reports
from shelfmark.sources.catalog import load_tables

JOBS = {**reports.AS_WRITTEN, **described.DESCRIBED_FUNCS, **circulation.CIRCULATION_FUNCS,
        **quality.QUALITY_FUNCS}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cross_product(t, name):
    plan = _plan(JOBS[name](t))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} uses {banned}"


def test_report_date_filters_reach_the_scan(t):
    plan = _plan(reports.active_borrowers(t))
    assert "PushedFilters: [IsNotNull(due_date), GreaterThanOrEqual(due_date," in plan
    month = _plan(reports.december_book_loans(t))
    assert "GreaterThanOrEqual(loan_date,2023-12-01)" in month
    assert "LessThan(loan_date,2024-01-01)" in month


def test_scans_read_only_needed_columns(t):
    plan = _plan(reports.top_libraries_by_copies(t))
    assert "ReadSchema: struct<library_id:bigint>" in plan


def test_sequential_jobs_build_no_cross_product(t):
    for df in (lending.borrow_books(t), admission.concurrent_loan_limit(t)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan
