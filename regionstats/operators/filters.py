"""Row filters that slice a fact table to one level of its dimensions.

Subtotals sit beside detail rows in the raw tables, so a total is only right
after fixing every dimension to one level. Text matches exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions.dates import iso_date_in_year, year_range


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep one level of a dimension; null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Drop one level of a dimension, keeping rows where the column is null."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def slice_dimensions(df: DataFrame, levels: Mapping[str, object]) -> DataFrame:
    """Fix several dimensions at once with one conjunction."""
    cond = F.lit(True)
    for column, value in levels.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.filter(F.col(column).isin(list(values)))


def filter_year(df: DataFrame, column: str, year: int, text: bool = True) -> DataFrame:
    """Keep one calendar year.

    For text dates, only exact ISO dates count; for date or timestamp columns
    a half-open range is used so that both bounds reach the scan.
    """
    cond = iso_date_in_year(column, year) if text else year_range(column, year)
    return df.filter(cond)


def drop_invalid(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose measure is null or NaN."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~F.isnan(c))
