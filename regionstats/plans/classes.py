"""Choosing class breaks for the rate map from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionstats.operators.breaks import approx_quantile_cuts, natural_breaks
from regionstats.plans.rates import regional_rates_from_tables

RATE = "crimes_per_10k_population"


def natural_breaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return natural_breaks(regional_rates_from_tables(spark, tables_dir), RATE, 4)


def rate_quantile_breaks_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantile_cuts(regional_rates_from_tables(spark, tables_dir), RATE)
