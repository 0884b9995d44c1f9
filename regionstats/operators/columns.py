"""Column-shaping steps: pick and rename, derive, lift nested fields, order by a measure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pick columns in the given order and rename them (``{source: target}``)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add computed columns in order, so a later one may use an earlier one."""
    for name, expr in columns.items():
        df = df.withColumn(name, expr)
    return df


def nested_field(df: DataFrame, path: str, alias: str) -> DataFrame:
    """Lift a nested field into a top-level column.

    ``path`` uses dots between levels, such as ``properties.NAME``; a map
    level is looked up by key, a struct level by field name.
    """
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c[p]
    return df.withColumn(alias, c)


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Highest measure first, missing last, ties by the key (a total order)."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())
