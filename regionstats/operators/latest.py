"""Keep one current row per key, where a later version replaces an earlier one.

The winner of each key is the row that is greatest by the ordering columns,
compared left to right with nulls lowest; the remaining columns break exact
ties, so tied rows that are equal collapse to one and the choice never
depends on arrival order or batching, and applying the same rows twice
changes nothing.

Version keys are nearly unique (most keys have one row), so a partial
aggregate before the shuffle would sort every map partition for almost no
reduction. A window instead shuffles the rows once on the key and sorts them
once. It keeps rows that nothing precedes: for a ``row_number`` of 1 Spark would
first look for each partition's own winners, with a sort of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one that is greatest by ``order`` (nulls lowest).

    Returns the key columns followed by ``keep`` (default: every other column).
    """
    keys = list(keys)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranking = [c.desc_nulls_last() for c in order_cols]
    orderable = {f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)}
    ranking += [F.col(c).desc_nulls_last() for c in keep if c in orderable]
    w = Window.partitionBy(*keys).orderBy(*ranking)
    ranked = df.select(*keys, *keep, F.lag(F.lit(True)).over(w).alias("_beaten"))
    return ranked.filter(F.col("_beaten").isNull()).select(*keys, *keep)
