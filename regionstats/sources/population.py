"""Current population estimates: a later row of the source file revises an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions.dates import parse_iso_date
from regionstats.functions.numbers import scale_units
from regionstats.operators.latest import latest_by_key

POPULATION_KEY = ("state", "period_date", "sex", "age", "ethnicity")


def quarantined_population(raw: DataFrame) -> DataFrame:
    """Rows whose date text is not an exact ISO date."""
    return raw.filter(parse_iso_date("date").isNull()).withColumn("reason", F.lit("bad_date"))


def current_population(raw: DataFrame, unit: float = 1000.0) -> DataFrame:
    """One row per (state, period_date, sex, age, ethnicity): the highest ``row_no``.

    The winner's population is kept even when null; ``people`` is it times ``unit``.
    """
    rows = raw.withColumn("period_date", parse_iso_date("date")).filter(
        F.col("period_date").isNotNull())
    cur = latest_by_key(rows, POPULATION_KEY, ["row_no"], keep=["row_no", "population"])
    return cur.select("row_no", "state", "period_date", "sex", "age", "ethnicity",
                      "population", scale_units("population", unit).alias("people"))
