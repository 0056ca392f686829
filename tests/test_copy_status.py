"""The status of copies is the same however loans and returns arrive, and after restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfmark.oracle import bag_difference, duckdb_rows
from shelfmark.sources.catalog import load_tables
from shelfmark.streaming import copies
from shelfmark.streaming.loans import run_to_end


def _deal(df, folder, part, parts, seed):
    """Add one of ``parts`` shares of the rows to ``folder`` as a file; rows fall to shares at random."""
    df.filter(F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_status_does_not_depend_on_arrival(spark, data_dir, scratch, seed):
    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root)
    loans, returns, output, checkpoint = (os.path.join(scratch, name) for name in ["loans", "returns", "status", "ck"])
    run = lambda: run_to_end(copies.copy_status_stream(spark, loans, returns, output, checkpoint))
    for part in range(3):
        _deal(t.book_loans, loans, part, 3, seed)
        _deal(t.get("loan_returns"), returns, 2 - part, 3, seed)
        run()
    columns, expected = duckdb_rows(copies.COPY_STATUS_SQL, root)
    status = copies.read_copy_status(t, output)
    assert status.columns == columns
    assert bag_difference([tuple(r) for r in status.collect()], expected) == ""
    # The last micro-batch runs again once its commit is gone.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in [str(last), f".{last}.crc"]:
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert bag_difference([tuple(r) for r in copies.read_copy_status(t, output).collect()], expected) == ""
