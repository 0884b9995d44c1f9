"""Many-to-one left lookups and anti joins between regions and measures.

A lookup never adds or removes left rows. Duplicate keys on the right are
resolved explicitly (the greatest ``order_by`` wins) or rejected inside the
plan, because a distributed table has no "last" row. Null keys never match.
The right side is reduced to one row per key before the join; Spark then
broadcasts it when adaptive execution measures it as small, and otherwise
shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionstats.operators.latest import latest_by_key


def unique_on(right: DataFrame, key: str, fields: Sequence[str],
              order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The right side reduced to one row per non-null key.

    With ``order_by`` the greatest row wins. Without it, a repeated key stops
    the query with an error raised inside the plan.
    """
    fields = [f for f in fields if f != key]
    right = right.filter(F.col(key).isNotNull())
    if order_by:
        return latest_by_key(right, [key], order_by, keep=fields)
    counted = right.select(key, *fields).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(f).alias(f) for f in fields])
    guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit("duplicate lookup key: "), F.col(key).cast("string"))))
    return counted.filter(guard.isNull()).select(key, *fields)


def lookup_fields(left: DataFrame, right: DataFrame, left_on: Column | str,
                  right_key: str, fields: Sequence[str],
                  order_by: Sequence[Column | str] | None = None,
                  prefix: str = "") -> DataFrame:
    """Copy ``fields`` from the right row whose key equals ``left_on``.

    ``left_on`` may be a nested field or a computed Column. A miss gives
    nulls. Output keeps every left row, in the left's columns plus the fields.
    """
    lk = F.col(left_on) if isinstance(left_on, str) else left_on
    r = unique_on(right, right_key, fields, order_by)
    r = r.select(F.col(right_key).alias("_rk"),
                 *[F.col(f).alias(prefix + f) for f in fields if f != right_key])
    joined = left.withColumn("_lk", lk).join(r, F.col("_lk") == F.col("_rk"), "left")
    return joined.drop("_lk", "_rk")


def lookup_last(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                value: str, order_by: Sequence[Column | str], alias: str | None = None
                ) -> DataFrame:
    """Attach one value by key; among duplicate keys the greatest ``order_by`` wins."""
    out = lookup_fields(left, right, left_key, right_key, [value], order_by)
    return out.withColumnRenamed(value, alias) if alias else out


def without_match(left: DataFrame, right: DataFrame, left_key: Column | str,
                  right_key: Column | str) -> DataFrame:
    """Left rows whose key has no equal on the right (a left anti join)."""
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    r = right.select(rk.alias("_rk")).filter(F.col("_rk").isNotNull())
    return left.join(r, lk == F.col("_rk"), "left_anti")
