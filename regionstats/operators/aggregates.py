"""Aggregations: totals, value counts, filter funnels and measure extents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], measure: str,
              alias: str | None = None) -> DataFrame:
    """Total a measure per key, the way pandas does.

    Rows with a null key are dropped, null measures are ignored and a group
    whose measures are all null totals 0. Spark aggregates partially on each
    partition before the shuffle, which also absorbs very large groups.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null)
              .groupBy(*keys)
              .agg(F.coalesce(F.sum(measure), F.lit(0)).cast("long")
                   .alias(alias or measure)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Every value of a column, null included, once."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, columns: Sequence[str], dimension_name: str = "dimension",
                 value_name: str = "value", count_name: str = "n_rows") -> DataFrame:
    """Row count of every value of every listed column, in one pass.

    The columns are unpivoted into (dimension, value) pairs and counted in a
    single aggregate, so the table is scanned once for all dimensions.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(dimension_name), F.col(c).cast("string").alias(value_name))
        for c in columns]))
    return (df.select(pairs.alias("p"))
              .groupBy(F.col("p")[dimension_name].alias(dimension_name),
                       F.col("p")[value_name].alias(value_name))
              .agg(F.count(F.lit(1)).alias(count_name)))


def filter_funnel(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each successive filter, as ``(step, name, n_rows)``.

    Step 0 counts every row. Each later step's predicate is combined with all
    before it, and every count comes from one aggregate over one scan.
    """
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("s0")]
    for i, (_, pred) in enumerate(steps, start=1):
        cond = cond & F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    names = ["input"] + [name for name, _ in steps]
    counts = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("name"),
                 F.col(f"s{i}").cast("long").alias("n_rows"))
        for i, n in enumerate(names)]))
    return counts.select(rows.alias("r")).select("r.step", "r.name", "r.n_rows")


def measure_extent(df: DataFrame, column: str) -> DataFrame:
    """Least and greatest valid value, with counts of valid and missing rows."""
    c = F.col(column)
    valid = c.isNotNull() & ~F.isnan(c)
    return df.agg(
        F.min(F.when(valid, c)).alias("min_value"),
        F.max(F.when(valid, c)).alias("max_value"),
        F.count_if(valid).cast("long").alias("n_valid"),
        F.count_if(~valid | c.isNull()).cast("long").alias("n_missing"),
    )
