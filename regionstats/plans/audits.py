"""Data-quality reports over the raw tables, for the people who maintain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.functions.dates import is_iso_date
from regionstats.operators.aggregates import value_counts
from regionstats.plans.ingest import OFFENCE_CURRENT_SQL, POPULATION_CURRENT_SQL, offence_current
from regionstats.plans.rates import DEFAULT, ISO_DATE_SQL, RateSpec
from regionstats.sources import offences as offence_src
from regionstats.sources import population as population_src
from regionstats.sources.tables import Tables

OFFENCE_DIMENSIONS = ("office", "state", "district", "category", "type", "date")
SUBTOTAL_GROUP = ("office", "state", "category", "period_date")


def distinct_dimension_values(raw: DataFrame) -> DataFrame:
    """Every value of every offence dimension with its row count, in one pass."""
    return value_counts(raw, OFFENCE_DIMENSIONS)


def date_text_audit(offence_raw: DataFrame, population_raw: DataFrame) -> DataFrame:
    """Date texts that are null or not exact ISO dates, with their row counts."""
    def bad(df: DataFrame, source: str) -> DataFrame:
        return (df.filter(~is_iso_date("date"))
                  .groupBy(F.col("date").alias("date_text"))
                  .agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(source).alias("source"), "date_text", "n_rows"))
    return bad(offence_raw, "offence_counts").unionByName(
        bad(population_raw, "population_counts"))


def subtotal_consistency(current: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Stored subtotals that differ from the sum of the rows they summarise.

    Every current row is read once and placed in both levels: at the type
    level it belongs to the group of its district, at the district level to
    the group of its type. One aggregate over both levels tells the stored
    row from its parts with conditional sums. Groups of both contain
    ``SUBTOTAL_GROUP``; if its rows lie together, nothing is shuffled here.
    """
    none = F.lit(None).cast("string")
    both = F.explode(F.array(
        F.struct(F.lit("type").alias("level"), F.col("district").alias("district"),
                 none.alias("type"), (F.col("type") == F.lit(spec.type_total)).alias("stored")),
        F.struct(F.lit("district").alias("level"), none.alias("district"),
                 F.col("type").alias("type"),
                 (F.col("district") == F.lit(spec.district_total)).alias("stored"))))
    rows = current.select("office", "state", "category", "period_date", "crimes",
                          both.alias("l")).select(
        F.col("l.level").alias("level"), "office", "state", F.col("l.district").alias("district"),
        "category", F.col("l.type").alias("type"), "period_date", "crimes",
        F.col("l.stored").alias("is_stored"))
    is_stored = F.col("is_stored")
    keys = ["level", "office", "state", "district", "category", "type", "period_date"]
    g = rows.groupBy(*keys).agg(
        F.count_if(is_stored).alias("_n_stored"),
        F.count_if(~is_stored).alias("_n_parts"),
        F.coalesce(F.sum(F.when(is_stored, F.col("crimes"))), F.lit(0)).cast("long")
        .alias("stored"),
        F.coalesce(F.sum(F.when(~is_stored, F.col("crimes"))), F.lit(0)).cast("long")
        .alias("parts"))
    return g.filter((F.col("_n_stored") > 0) & (F.col("_n_parts") > 0)
                    & (F.col("stored") != F.col("parts"))).select(*keys, "stored", "parts")


def national_reconciliation(current: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """National subtotal rows against the sum of the state subtotal rows."""
    rows = current.filter(F.col("district") == F.lit(spec.district_total))
    is_nat = F.col("state") == F.lit(spec.national)
    g = rows.groupBy("category", "type", "period_date").agg(
        F.coalesce(F.sum(F.when(is_nat, F.col("crimes"))), F.lit(0)).cast("long")
        .alias("national"),
        F.coalesce(F.sum(F.when(~F.coalesce(is_nat, F.lit(False)), F.col("crimes"))),
                   F.lit(0)).cast("long").alias("states"))
    return g.withColumn("difference", F.col("national") - F.col("states"))


def population_margin_check(current: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Per state and date: the total and the sums of each breakdown.

    A sum is null unless every one of its parts is present and non-null. The
    input has one row per key, so counting the non-null parts is enough.
    """
    sex, age, eth = F.col("sex"), F.col("age"), F.col("ethnicity")
    both, overall = F.lit(spec.sex_total), F.lit(spec.age_total)
    eth_all = F.lit(spec.ethnicity_total)
    groups = {
        "sex_sum": ((age == overall) & (eth == eth_all), sex, ("male", "female")),
        "age_sum": ((sex == both) & (eth == eth_all), age, ("0-14", "15-24", "25-64", "65+")),
        "ethnicity_sum": ((sex == both) & (age == overall), eth,
                          ("citizen_group_1", "citizen_group_2", "citizen_group_3",
                           "non_citizen")),
    }
    is_total = (sex == both) & (age == overall) & (eth == eth_all)
    aggs = [F.count_if(is_total).alias("_n_total"),
            F.max(F.when(is_total, F.col("population"))).alias("total")]
    for name, (cond, col, parts) in groups.items():
        member = cond & col.isin(list(parts))
        ok = member & F.col("population").isNotNull()
        aggs += [F.count_if(ok).alias(f"_{name}_n"),
                 F.sum(F.when(ok, F.col("population"))).alias(f"_{name}_v")]
    g = current.groupBy("state", "period_date").agg(*aggs).filter(F.col("_n_total") > 0)
    out = [F.col("state"), F.col("period_date"), F.col("total")]
    for name, (_, _, parts) in groups.items():
        out.append(F.when(F.col(f"_{name}_n") == len(parts), F.col(f"_{name}_v")).alias(name))
    return g.select(*out)


def population_revisions(raw: DataFrame) -> DataFrame:
    """Keys that occur more than once, with the first and the current value."""
    keys = ["state", "date", "sex", "age", "ethnicity"]
    g = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("population", "row_no").alias("_first"),
        F.max_by("population", "row_no").alias("_last"))
    first, last = F.col("_first"), F.col("_last")
    changed = ~((first.isNull() & last.isNull())
                | (first.isNotNull() & last.isNotNull() & (first == last)))
    return g.filter(F.col("n_rows") > 1).select(
        *keys, "n_rows", first.alias("first_population"), last.alias("last_population"),
        changed.alias("changed"))


def distinct_districts_approx(raw: DataFrame, spec: RateSpec = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct districts per state (HyperLogLog++, relative error ``rsd``).

    Repeats are dropped first and states dealt out to tasks, so a task holds the sketches of its own states alone.
    """
    d = F.when(F.col("district") != F.lit(spec.district_total), F.col("district"))
    pairs = raw.filter(F.col("state").isNotNull()).select("state", d.alias("district")).distinct()
    n_parts = 4 * raw.sparkSession.sparkContext.defaultParallelism
    return (pairs.repartition(n_parts, "state").groupBy("state")
               .agg(F.approx_count_distinct("district", rsd).cast("long").alias("n_districts")))


# ---------------------------------------------------------------- from tables

def distinct_dimension_values_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_dimension_values(Tables(spark, tables_dir).offence_counts)


def date_text_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return date_text_audit(t.offence_counts, t.population_counts)


def _current_offences(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).offence_counts
    return offence_src.current_offences(offence_src.typed_offences(raw))


def subtotal_consistency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subtotal_consistency(offence_current(Tables(spark, tables_dir).offence_counts, SUBTOTAL_GROUP))


def national_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return national_reconciliation(_current_offences(spark, tables_dir))


def population_margin_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = population_src.current_population(Tables(spark, tables_dir).population_counts)
    return population_margin_check(cur)


def population_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_revisions(Tables(spark, tables_dir).population_counts)


def distinct_districts_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_districts_approx(Tables(spark, tables_dir).offence_counts)


# ---------------------------------------------------------------- DuckDB statements

DISTINCT_DIMENSION_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS n_rows "
    f"FROM offence_counts GROUP BY {d}" for d in OFFENCE_DIMENSIONS)

DATE_TEXT_AUDIT_SQL = f"""
SELECT 'offence_counts' AS source, date AS date_text, count(*) AS n_rows
FROM offence_counts WHERE NOT coalesce({ISO_DATE_SQL.format(c='date')}, false) GROUP BY date
UNION ALL
SELECT 'population_counts', date, count(*)
FROM population_counts WHERE NOT coalesce({ISO_DATE_SQL.format(c='date')}, false) GROUP BY date
"""

SUBTOTAL_CONSISTENCY_SQL = f"""
WITH c AS ({OFFENCE_CURRENT_SQL}),
t AS (
  SELECT 'type' AS level, office, state, district, category, NULL::VARCHAR AS type, period_date,
         CAST(coalesce(sum(crimes) FILTER (WHERE type = 'all'), 0) AS BIGINT) AS stored,
         CAST(coalesce(sum(crimes) FILTER (WHERE type <> 'all'), 0) AS BIGINT) AS parts,
         count(*) FILTER (WHERE type = 'all') AS ns, count(*) FILTER (WHERE type <> 'all') AS np
  FROM c GROUP BY office, state, district, category, period_date),
d AS (
  SELECT 'district' AS level, office, state, NULL::VARCHAR AS district, category, type,
         period_date,
         CAST(coalesce(sum(crimes) FILTER (WHERE district = 'All'), 0) AS BIGINT) AS stored,
         CAST(coalesce(sum(crimes) FILTER (WHERE district <> 'All'), 0) AS BIGINT) AS parts,
         count(*) FILTER (WHERE district = 'All') AS ns,
         count(*) FILTER (WHERE district <> 'All') AS np
  FROM c GROUP BY office, state, category, type, period_date)
SELECT level, office, state, district, category, type, period_date, stored, parts
FROM (SELECT * FROM t UNION ALL SELECT * FROM d)
WHERE ns > 0 AND np > 0 AND stored <> parts
"""

NATIONAL_RECONCILIATION_SQL = f"""
SELECT category, type, period_date,
       CAST(coalesce(sum(crimes) FILTER (WHERE state = 'Veloria'), 0) AS BIGINT) AS national,
       CAST(coalesce(sum(crimes) FILTER (WHERE state <> 'Veloria'), 0) AS BIGINT) AS states,
       national - states AS difference
FROM ({OFFENCE_CURRENT_SQL}) WHERE district = 'All'
GROUP BY category, type, period_date
"""

POPULATION_MARGIN_CHECK_SQL = f"""
WITH c AS ({POPULATION_CURRENT_SQL})
SELECT state, period_date,
  max(population) FILTER (WHERE sex = 'both' AND age = 'overall' AND ethnicity = 'overall')
    AS total,
  CASE WHEN count(population) FILTER (WHERE age = 'overall' AND ethnicity = 'overall'
                                      AND sex IN ('male', 'female')) = 2
       THEN sum(population) FILTER (WHERE age = 'overall' AND ethnicity = 'overall'
                                    AND sex IN ('male', 'female')) END AS sex_sum,
  CASE WHEN count(population) FILTER (WHERE sex = 'both' AND ethnicity = 'overall'
                                      AND age IN ('0-14', '15-24', '25-64', '65+')) = 4
       THEN sum(population) FILTER (WHERE sex = 'both' AND ethnicity = 'overall'
                                    AND age IN ('0-14', '15-24', '25-64', '65+')) END AS age_sum,
  CASE WHEN count(population) FILTER (WHERE sex = 'both' AND age = 'overall' AND ethnicity IN
         ('citizen_group_1', 'citizen_group_2', 'citizen_group_3', 'non_citizen')) = 4
       THEN sum(population) FILTER (WHERE sex = 'both' AND age = 'overall' AND ethnicity IN
         ('citizen_group_1', 'citizen_group_2', 'citizen_group_3', 'non_citizen')) END
    AS ethnicity_sum
FROM c GROUP BY state, period_date
HAVING count(*) FILTER (WHERE sex = 'both' AND age = 'overall' AND ethnicity = 'overall') > 0
"""

POPULATION_REVISIONS_SQL = """
SELECT state, date, sex, age, ethnicity, count(*) AS n_rows,
       arg_min_null(population, row_no) AS first_population,
       arg_max_null(population, row_no) AS last_population,
       NOT ((arg_min_null(population, row_no) IS NULL AND arg_max_null(population, row_no) IS NULL)
            OR coalesce(arg_min_null(population, row_no) = arg_max_null(population, row_no), false))
         AS changed
FROM population_counts GROUP BY state, date, sex, age, ethnicity HAVING count(*) > 1
"""
