"""Name expressions: spelling fixes, notes and loose comparison keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_names(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Rewrite the listed spellings; every other name passes through unchanged.

    For a short, fixed list. A large alias table is joined instead
    (see ``operators.lookups.lookup_fields``).
    """
    c = _col(c)
    if not aliases:
        return c
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), c)


def concat_note(c: Column | str, prefix: str = "Data is not available in ") -> Column:
    """Message text for a region without data; null name gives null."""
    return F.concat(F.lit(prefix), _col(c))


def loose_key(c: Column | str) -> Column:
    """Lower case with white space and dots removed, to spot spelling variants."""
    return F.regexp_replace(F.lower(_col(c)), r"(?U)[\s.]", "")


def flag_members(c: Column | str, names) -> Column:
    """1 for listed names and 0 for everything else; drops no rows."""
    return F.when(_col(c).isin(list(names)), F.lit(1)).otherwise(F.lit(0))
