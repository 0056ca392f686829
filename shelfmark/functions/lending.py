"""Column expressions shared by the lending jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender labels printed by the author reports, by gender id; any other id is OSTALO.
GENDER_LABELS = {1: "MUŠKI", 2: "ŽENSKI", 0: "NEPOZNATO"}
OTHER_GENDER_LABEL = "OSTALO"

# Debt text shown when a member owes nothing.
NO_DEBT_TEXT = "ČISTO"

# Daily late-fee tariff: June to September 30 on weekdays and 20 at weekends for
# every genre; other months 50 for reading material, else 40 on weekdays and 20
# at weekends.
SUMMER_MONTHS = (6, 9)
SUMMER_WEEKDAY_RATE, SUMMER_WEEKEND_RATE = 30, 20
READING_MATERIAL_RATE = 50
WEEKDAY_RATE, WEEKEND_RATE = 40, 20

# Days a borrowed book is lent for.
LOAN_DAYS = 20

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from ``YYYY-MM-DD`` text or a ``date``; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def is_weekend(day: Column | str) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_col(day)).isin(1, 7)


def is_summer(day: Column | str) -> Column:
    return F.month(_col(day)).between(*SUMMER_MONTHS)


def late_fee_rate(day: Column | str, reading_material: Column | bool | None) -> Column:
    """Daily late fee on ``day`` under the seasonal, weekend and genre tariff.

    ``reading_material=None`` prices every book as "other", the genre-blind
    form of the tariff.
    """
    d = _col(day)
    weekend = is_weekend(d)
    other = F.when(weekend, F.lit(WEEKEND_RATE)).otherwise(F.lit(WEEKDAY_RATE))
    if reading_material is not None:
        rm = reading_material if isinstance(reading_material, Column) else F.lit(reading_material)
        other = F.when(F.coalesce(rm, F.lit(False)), F.lit(READING_MATERIAL_RATE)).otherwise(other)
    summer = F.when(weekend, F.lit(SUMMER_WEEKEND_RATE)).otherwise(F.lit(SUMMER_WEEKDAY_RATE))
    return F.when(is_summer(d), summer).otherwise(other).cast("int")


def gender_label(gender_id: Column | str) -> Column:
    g = _col(gender_id)
    expr = None
    for gid, label in GENDER_LABELS.items():
        expr = (F.when(g == gid, F.lit(label)) if expr is None
                else expr.when(g == gid, F.lit(label)))
    return expr.otherwise(F.lit(OTHER_GENDER_LABEL))


def full_name(first: Column | str = "author_name", last: Column | str = "surname") -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def debt_text(amount: Column | str) -> Column:
    """Plain digits of an amount, or the no-debt text when it is zero or missing."""
    a = F.coalesce(_col(amount), F.lit(0))
    return F.when(a == 0, F.lit(NO_DEBT_TEXT)).otherwise(a.cast("string"))


def month_range(year: int, month: int) -> tuple[Column, Column]:
    """Half-open [first day, first day of next month) as date literals.

    A range on the raw column reaches the Parquet scan as a pushed filter,
    which ``year(d) = y AND month(d) = m`` would not.
    """
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return as_date(start), as_date(end)


def trimmed_length(text: Column | str) -> Column:
    """Characters of a text after trailing spaces (U+0020 only) are removed."""
    return F.length(F.rtrim(_col(text)))
