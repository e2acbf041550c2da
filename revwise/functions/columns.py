"""Scalar column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_SERIES = "all"

# Request spellings, compared in lower case, that select the total series.
ALL_SPELLINGS = ("all", "all countries")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_date(year: str | Column = "year", month: str | Column = "month",
              day: str | Column = "day") -> Column:
    """Calendar date of integer date parts."""
    return F.make_date(_c(year), _c(month), _c(day))


def clean_invoice(invoice: str | Column = "invoice") -> Column:
    """Invoice number with every non-digit removed, so C100 and 100 match."""
    return F.regexp_replace(_c(invoice), r"\D", "")


def country_slug(country: str | Column = "country") -> Column:
    """Lower case, with every run of white space turned into one underscore."""
    return F.regexp_replace(F.lower(_c(country)), r"\s+", "_")


def date_label(date: str | Column = "date") -> Column:
    return F.date_format(_c(date), "yyyy-MM-dd")


def year_month(date: str | Column = "date") -> Column:
    return F.date_format(_c(date), "yyyy-MM")


def week_end(date: str | Column = "date") -> Column:
    """The Sunday that closes the Monday-to-Sunday week of ``date``."""
    return F.next_day(F.date_sub(_c(date), 1), "Sun")


def digits_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date of three digit-only parts (padded or not); null when not a real date."""
    y, m, d = (_c(year).cast("string"), _c(month).cast("string"), _c(day).cast("string"))
    ok = y.rlike(r"^[0-9]+$") & m.rlike(r"^[0-9]+$") & d.rlike(r"^[0-9]+$")
    yi, mi, di = (y.try_cast("int"), m.try_cast("int"), d.try_cast("int"))
    real = (ok & yi.between(1, 9999) & mi.between(1, 12) & (di >= 1))
    first = F.make_date(yi, mi, F.lit(1))
    return F.when(real, F.when(di <= F.dayofmonth(F.last_day(first)), F.make_date(yi, mi, di)))


def text_date(text: str | Column) -> Column:
    """Date of ``YYYY-M-D`` text with one- or two-digit month and day; else null."""
    t = _c(text)
    parts = F.split(t, "-")
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                  digits_date(F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)))


def money_sum(col: str | Column = "price") -> Column:
    """Exact decimal sum of prices; nulls skipped, 0 when nothing is left."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("decimal(28,2)")


def count_sum(col: str | Column = "times_viewed") -> Column:
    """Sum of counts; nulls skipped, 0 when nothing is left."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("bigint")


def duration_text(seconds: str | Column) -> Column:
    """Seconds as ``HHH:MM:SS`` text, hours zero-padded to three digits."""
    total = F.floor(_c(seconds)).cast("bigint")
    return F.format_string("%03d:%02d:%02d", F.floor(total / 3600), F.floor(total % 3600 / 60), total % 60)
