"""Arithmetic and display expressions for measures and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that missing never compares as a value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def scale_units(c: Column | str, factor: float = 1000.0) -> Column:
    """Convert a measure in units of ``factor`` (thousands by default) to units."""
    return _col(c).cast("double") * F.lit(float(factor))


def rate_per(numerator: Column | str, denominator: Column | str,
             per: float = 10000.0) -> Column:
    """``numerator / denominator * per``: divide first, then multiply.

    A null or zero denominator gives null rather than an error or infinity.
    """
    d = _col(denominator).cast("double")
    return F.try_divide(_col(numerator).cast("double"), d) * F.lit(float(per))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` places the way pandas does: ``rint(x * 10^d) / 10^d``.

    ``rint`` rounds ties to even, so 0.125 gives 0.12 and 0.135 gives 0.14.
    """
    factor = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(factor)) / F.lit(factor)


def log_offset(c: Column | str, offset: float = 0.1,
               missing_as: float | None = None) -> Column:
    """Add a small offset so that zero has a logarithm.

    Missing stays missing unless ``missing_as`` gives a value to use instead.
    """
    c = _col(c).cast("double")
    if missing_as is not None:
        c = F.coalesce(c, F.lit(float(missing_as)))
    return c + F.lit(float(offset))


def fixed_decimals(c: Column | str, digits: int = 2) -> Column:
    """Text with exactly ``digits`` decimals ('35.10'); null stays null."""
    c = _col(c)
    rounded = round_half_even(c, digits)
    return F.when(c.isNotNull() & ~F.isnan(c),
                  F.format_string(f"%.{digits}f", rounded))


def thousands(c: Column | str) -> Column:
    """Whole number with comma thousands separators ('1,234,567'); null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%,d", c.cast("long")))
