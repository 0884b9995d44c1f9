"""Strict date handling for dates stored as text.

Raw tables hold dates as text in several layouts. Only an exact ISO
``yyyy-MM-dd`` calendar date is accepted: no trimming, no other layouts,
no impossible days. Filters on a year are written as a text range first, which
Spark pushes into the Parquet scan, and then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """The date of an exact ``yyyy-MM-dd`` text, else null (never an error).

    The pattern fixes the layout; the cast then rejects impossible days such
    as February 30. Casting is cheaper than parsing with a format string.
    """
    c = _col(c)
    return F.when((F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_iso_date(c: Column | str) -> Column:
    """True for an exact ISO calendar date text, false otherwise (also for null)."""
    return F.coalesce(parse_iso_date(c).isNotNull(), F.lit(False))


def text_year_range(c: Column | str, year: int) -> Column:
    """Text range that holds every ISO date of ``year``; pushable to the scan."""
    c = _col(c)
    return (c >= F.lit(f"{year:04d}-01-01")) & (c <= F.lit(f"{year:04d}-12-31"))


def iso_date_in_year(c: Column | str, year: int) -> Column:
    """True when the text is an exact ISO date in ``year``.

    The range test comes first so that Parquet row groups outside the year are
    skipped; every ISO date of the year lies inside the range, and text inside
    the range that is not a date fails the exact parse.
    """
    return text_year_range(c, year) & is_iso_date(c)


def year_range(c: Column | str, year: int) -> Column:
    """Half-open range ``[year-01-01, year+1-01-01)`` on a date or timestamp column."""
    c = _col(c)
    return (c >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        c < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text with an explicit format, null where it does not parse."""
    return F.try_to_date(_col(c), fmt)


def extract_year(c: Column | str) -> Column:
    return F.year(_col(c))
