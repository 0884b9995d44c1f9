"""Population jobs: yearly totals with gaps filled by interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.plans.rates import DEFAULT, RateSpec, is_population_total
from regionstats.sources.population import current_population
from regionstats.sources.tables import Tables


def population_gap_fill(current: DataFrame, first_year: int = 2012, last_year: int = 2023,
                        spec: RateSpec = DEFAULT) -> DataFrame:
    """Yearly total people per state, missing years filled by straight lines.

    Per state and year the total row with the latest date in the year counts;
    a value is known when non-null and non-zero. A missing year between two
    known years is interpolated from the nearest known year on each side; no
    extrapolation. The windows run per state over at most one row per year.
    """
    totals = current.filter(is_population_total(spec)).withColumn(
        "year", F.year("period_date"))
    per_year = (totals.groupBy("state", "year")
                      .agg(F.max_by("population", "period_date").alias("value")))
    known = per_year.filter(F.col("value").isNotNull() & (F.col("value") != 0))
    states = known.select("state").distinct()
    # Known years outside the range count as neighbours too.
    grid = (states.select("state", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
                  .unionByName(known.filter(~F.col("year").between(first_year, last_year)).select("state", "year")))
    g = grid.join(known, ["state", "year"], "left")
    known_year = F.when(F.col("value").isNotNull(), F.col("year"))
    before = Window.partitionBy("state").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("state").orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    g = g.select(
        "state", "year", "value",
        F.last(known_year, ignorenulls=True).over(before).alias("a"),
        F.last(F.when(F.col("value").isNotNull(), F.col("value")), ignorenulls=True)
        .over(before).alias("va"),
        F.first(known_year, ignorenulls=True).over(after).alias("b"),
        F.first(F.when(F.col("value").isNotNull(), F.col("value")), ignorenulls=True)
        .over(after).alias("vb"))
    interp = F.col("va") + (F.col("vb") - F.col("va")) * (
        (F.col("year") - F.col("a")).cast("double") / (F.col("b") - F.col("a")).cast("double"))
    people = (F.when(F.col("value").isNotNull(), F.col("value") * F.lit(spec.population_unit))
               .when(F.col("a").isNotNull() & F.col("b").isNotNull(),
                     interp * F.lit(spec.population_unit)))
    filled = F.col("value").isNull() & F.col("a").isNotNull() & F.col("b").isNotNull()
    return g.filter(F.col("year").between(first_year, last_year)).select("state", F.col("year").cast("int").alias("year"), people.alias("people"),
                    filled.alias("filled"))


def population_gap_fill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_population(Tables(spark, tables_dir).population_counts)
    return population_gap_fill(cur)
