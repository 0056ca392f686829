"""shelfmark: library lending analytics on Apache Spark.

Branches, books, physical copies, authors, members and loans are plain
Parquet tables. Every job here is a function from DataFrames to a
DataFrame, built from Spark's own relational operators so Catalyst can
push filters into the scan, prune columns and pick join strategies.

Subpackages:

* ``sources``   - declared table schemas, integrity rules and typed readers.
* ``functions`` - column expressions shared by jobs (tariff, labels, dates).
* ``operators`` - reusable relational building blocks (arrival order,
  per-group top-k cut-offs, distributed numbering, sequential admission).
* ``plans``     - the lending jobs: reports, data-quality checks, loan
  admission, catalogue loading and schema changes.
* ``streaming`` - Structured Streaming versions of the loan feed jobs.
"""

__all__ = ["session"]
