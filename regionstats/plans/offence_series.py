"""Jobs on the offence table as a set of series: rebuilt subtotals, revisions and outliers.

A series is one office, state, district, category and type over its periods, so
it is bounded by the calendar, whatever the number of rows that arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.operators.aggregates import group_sum
from regionstats.plans.ingest import OFFENCE_CURRENT_SQL, OFFENCE_INGEST_SQL, offence_current
from regionstats.plans.rates import DEFAULT, RateSpec, is_state_row, is_state_subtotal
from regionstats.session import Workspace
from regionstats.sources.offences import OFFENCE_KEY, typed_offences
from regionstats.sources.tables import Tables

SERIES = OFFENCE_KEY[:-1]
VINTAGES = 3
STATE_YEAR = ("state", "category", "year")


def rebuilt_subtotals(current: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Every subtotal of the offence table, summed from its detail rows.

    Rows whose district or type reads as a total marker in any case or with
    spaces around it are not details. Details are summed once; only those sums
    are then counted towards the levels above. A sum of nulls alone is 0. All groups
    below the nation contain ``STATE_YEAR``; if ``current`` has its rows together,
    only the states' sums are shuffled.
    """
    def is_total(name: str) -> Column:
        return F.lower(F.trim(name)) == "all"

    details = (current.filter(is_state_row(spec) & ~is_total("district") & ~is_total("type"))
                      .withColumn("year", F.col("year") if "year" in current.columns else F.year("period_date")))
    sums = group_sum(details, ["state", "district", "category", "type", "year"], "crimes")

    total = F.lit(spec.district_total)
    levels = sums.select("state", "category", "type", "year", "crimes", F.explode(F.array("district", total)).alias("district")).select(
        "state", "district", "category", "year", "crimes", F.explode(F.array("type", F.lit(spec.type_total))).alias("type"))
    states = Workspace(current.sparkSession, "rebuilt_subtotals").save(
        group_sum(levels, ["state", "district", "category", "type", "year"], "crimes"), "states")
    nation = group_sum(states.filter(F.col("district") == total), ["category", "type", "year"], "crimes")
    return states.unionByName(nation.withColumns({"state": F.lit(spec.national), "district": total}))


def offence_vintages(typed: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Each state's yearly total as known one, two and three years on, and its revisions.

    Vintage ``v`` holds what had arrived before 1 May of the ``v``-th year after
    the counted one. One aggregate per key picks the winner of every vintage.
    """
    rows = typed.filter(is_state_row(spec) & is_state_subtotal(spec)
                        & F.col("category").isin(list(spec.categories)))
    version = F.struct("loaded_at", "crimes")
    numbers = range(1, VINTAGES + 1)
    known = rows.groupBy(*OFFENCE_KEY, "year").agg(*[
        F.max(F.when(F.col("loaded_at") < F.make_date(F.col("year") + v, F.lit(5), F.lit(1)), version))
        .alias(f"v{v}") for v in numbers])
    totals = known.groupBy("state", "year").agg(
        *[F.count(f"v{v}").alias(f"n{v}") for v in numbers],
        *[F.coalesce(F.sum(f"v{v}.crimes"), F.lit(0)).alias(f"t{v}") for v in numbers])

    def row(v: int) -> Column:
        before = F.when(F.col(f"n{v - 1}") > 0, F.col(f"t{v}") - F.col(f"t{v - 1}")) if v > 1 else F.lit(None)
        return F.struct(F.lit(v).alias("vintage"), F.col(f"n{v}").alias("n"), F.col(f"t{v}").alias("total_crimes"),
                        before.cast("long").alias("revision"))

    return (totals.select("state", "year", F.inline(F.array(*[row(v) for v in numbers])))
                  .filter("n > 0").drop("n"))


def offence_outliers(current: DataFrame, limit: float = 3.5) -> DataFrame:
    """Counts far from the median of their own series, by the modified z-score.

    The spread is the median absolute deviation, taken as 1 where it is less,
    so that flat series do not report every small step. Null counts are left out.
    If ``current`` has the rows of each of the ``SERIES`` together, they are not shuffled.
    """
    series = Window.partitionBy(*SERIES)
    rows = current.filter(F.col("crimes").isNotNull()).select(
        *OFFENCE_KEY, "crimes", F.median("crimes").over(series).alias("median"))
    rows = rows.withColumn("mad", F.median(F.abs(F.col("crimes") - F.col("median"))).over(series))
    score = F.lit(0.6745) * (F.col("crimes") - F.col("median")) / F.greatest("mad", F.lit(1.0))
    return rows.withColumn("score", score).filter(F.abs("score") > limit)


def rebuilt_subtotals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuilt_subtotals(offence_current(Tables(spark, tables_dir).offence_counts, STATE_YEAR))


def offence_vintages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offence_vintages(typed_offences(Tables(spark, tables_dir).offence_counts))


def offence_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offence_outliers(offence_current(Tables(spark, tables_dir).offence_counts, SERIES))


# ---------------------------------------------------------------- DuckDB statements

REBUILT_SUBTOTALS_SQL = f"""
WITH detail AS (
  SELECT state, district, category, type, CAST(year(period_date) AS INTEGER) AS year, crimes
  FROM ({OFFENCE_CURRENT_SQL})
  WHERE state <> 'Veloria' AND lower(trim(district)) <> 'all' AND lower(trim(type)) <> 'all'),
placed AS (
  SELECT state, district, category, type, year, crimes FROM detail
  UNION ALL SELECT state, 'All', category, type, year, crimes FROM detail
  UNION ALL SELECT 'Veloria', 'All', category, type, year, crimes FROM detail),
typed AS (
  SELECT * FROM placed
  UNION ALL SELECT state, district, category, 'all', year, crimes FROM placed)
SELECT state, district, category, type, year, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS crimes
FROM typed GROUP BY ALL
"""

OFFENCE_VINTAGES_SQL = f"""
WITH known AS (
  SELECT o.*, vintage, row_number() OVER (
           PARTITION BY vintage, office, state, district, category, type, period_date
           ORDER BY loaded_at DESC, crimes DESC NULLS LAST) AS rn
  FROM ({OFFENCE_INGEST_SQL}) o, (VALUES (1), (2), (3)) v(vintage)
  WHERE loaded_at < make_date(year + vintage, 5, 1)),
totals AS (
  SELECT state, year, vintage, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS total_crimes
  FROM known
  WHERE rn = 1 AND state <> 'Veloria' AND district = 'All' AND type = 'all'
    AND category IN ('assault', 'property')
  GROUP BY ALL)
SELECT t.state, t.year, t.vintage, t.total_crimes, t.total_crimes - p.total_crimes AS revision
FROM totals t LEFT JOIN totals p
  ON p.state = t.state AND p.year = t.year AND p.vintage = t.vintage - 1
"""

OFFENCE_OUTLIERS_SQL = f"""
WITH rows AS (SELECT * FROM ({OFFENCE_CURRENT_SQL}) WHERE crimes IS NOT NULL),
mid AS (
  SELECT office, state, district, category, type, median(crimes) AS median
  FROM rows GROUP BY ALL),
off AS (
  SELECT r.*, m.median FROM rows r JOIN mid m
    ON r.office IS NOT DISTINCT FROM m.office AND r.state = m.state AND r.district IS NOT DISTINCT FROM m.district
   AND r.category IS NOT DISTINCT FROM m.category AND r.type IS NOT DISTINCT FROM m.type),
spread AS (
  SELECT *, median(abs(crimes - median)) OVER (PARTITION BY office, state, district, category, type) AS mad
  FROM off)
SELECT office, state, district, category, type, period_date, crimes, median, mad,
       0.6745::DOUBLE * (crimes - median) / greatest(mad, 1.0) AS score
FROM spread
WHERE abs(0.6745::DOUBLE * (crimes - median) / greatest(mad, 1.0)) > 3.5
"""
