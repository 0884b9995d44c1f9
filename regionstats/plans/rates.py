"""Offence totals and per-capita rates by region.

The raw offence table stores subtotals beside detail rows: district ``All``
is the state subtotal over its districts and type ``all`` the category
subtotal over its types, and the national marker state holds national
subtotal rows. A rate job therefore slices to exactly one level of every
dimension before totalling, then divides by the region's population.

Plan shape: both input scans carry their filters (the year as a text range
reaches the Parquet reader), both sides are aggregated before the join, and
the join meets one row per state on each side, so the only large shuffle is
the partial-aggregated one of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.functions.classify import (CRIME_BAND_COLOURS, CRIME_BAND_CUTS,
                                            CRIME_BAND_LABELS, pick, threshold_index)
from regionstats.functions.dates import is_iso_date, iso_date_in_year, parse_iso_date
from regionstats.functions.numbers import rate_per, round_half_even, scale_units
from regionstats.operators.aggregates import filter_funnel, group_sum, measure_extent
from regionstats.operators.ordering import global_positions
from regionstats.session import Workspace
from regionstats.sources.tables import Tables


@dataclass(frozen=True)
class RateSpec:
    """Parameters of the regional rate job."""

    year: int = 2016
    categories: tuple[str, ...] = ("assault", "property")
    national: str = "Veloria"
    district_total: str = "All"
    type_total: str = "all"
    per: float = 10000.0
    population_unit: float = 1000.0
    sex_total: str = "both"
    age_total: str = "overall"
    ethnicity_total: str = "overall"


DEFAULT = RateSpec()


# ---------------------------------------------------------------- predicates

def is_state_row(spec: RateSpec = DEFAULT) -> Column:
    """A row of a real state: not null and not the national marker."""
    return F.col("state").isNotNull() & (F.col("state") != F.lit(spec.national))


def is_state_subtotal(spec: RateSpec = DEFAULT) -> Column:
    """A stored state-and-category subtotal row (district and type totals)."""
    return ((F.col("district") == F.lit(spec.district_total))
            & (F.col("type") == F.lit(spec.type_total)))


def fact_steps(spec: RateSpec = DEFAULT) -> list[tuple[str, Column]]:
    """The successive filters of the rate job, named for the audit funnel."""
    return [
        ("not_national", ~F.col("state").eqNullSafe(F.lit(spec.national))),
        ("district_all", F.col("district") == F.lit(spec.district_total)),
        ("type_all", F.col("type") == F.lit(spec.type_total)),
        ("year", iso_date_in_year("date", spec.year)),
        ("categories", F.col("category").isin(list(spec.categories))),
    ]


def qualifying_facts(offences: DataFrame, spec: RateSpec = DEFAULT,
                     year: int | None = None, categories: Sequence[str] | None = None
                     ) -> DataFrame:
    """State subtotal rows of one year (or of every year with ``year=None``).

    ``categories=None`` keeps every category. With a year, the date must be an
    ISO date inside it; without, any ISO date counts and a ``year`` column is
    added.
    """
    cond = is_state_row(spec) & is_state_subtotal(spec)
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    if year is not None:
        return offences.filter(cond & iso_date_in_year("date", year))
    return (offences.filter(cond & is_iso_date("date"))
                    .withColumn("year", F.year(parse_iso_date("date"))))


# ---------------------------------------------------------------- population

def is_population_total(spec: RateSpec = DEFAULT) -> Column:
    return ((F.col("sex") == F.lit(spec.sex_total))
            & (F.col("age") == F.lit(spec.age_total))
            & (F.col("ethnicity") == F.lit(spec.ethnicity_total)))


def state_people(population: DataFrame, year: int | None, spec: RateSpec = DEFAULT
                 ) -> DataFrame:
    """People per state (and year) from the current total-population row.

    The row with the highest ``row_no`` wins, even when its value is null.
    Returns ``(state, people)``, or ``(state, year, people)`` for all years.
    """
    totals = population.filter(is_population_total(spec) & F.col("state").isNotNull())
    if year is not None:
        keys = ["state"]
        totals = totals.filter(iso_date_in_year("date", year))
    else:
        keys = ["state", "year"]
        totals = (totals.filter(is_iso_date("date"))
                        .withColumn("year", F.year(parse_iso_date("date"))))
    # max_by keeps the latest row's value even when it is null, and runs as a
    # code-generated hash aggregate with a partial step before the shuffle.
    best = totals.groupBy(*keys).agg(F.max_by("population", "row_no").alias("_pop"))
    return best.select(*keys, scale_units(F.col("_pop"), spec.population_unit).alias("people"))


def add_rate(totals: DataFrame, people: DataFrame, keys: Sequence[str],
             spec: RateSpec = DEFAULT, rate_name: str = "crimes_per_10k_population"
             ) -> DataFrame:
    """Join totals to people and add the rounded rate per ``spec.per`` people."""
    joined = totals.join(people, list(keys), "left")
    return joined.withColumn(
        rate_name, round_half_even(rate_per("total_crimes", "people", spec.per), 2))


# ---------------------------------------------------------------- jobs

def regional_rates(offences: DataFrame, population: DataFrame,
                   spec: RateSpec = DEFAULT) -> DataFrame:
    """One year's offence total and rounded rate per 10,000 people per state."""
    facts = qualifying_facts(offences, spec, spec.year, spec.categories)
    totals = group_sum(facts, ["state"], "crimes", "total_crimes")
    people = state_people(population, spec.year, spec)
    return (add_rate(totals, people, ["state"], spec)
            .select("state", "total_crimes", "crimes_per_10k_population"))


def rate_funnel(offences: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Rows left after each filter of the rate job: ``(step, name, n_rows)``."""
    return filter_funnel(offences, fact_steps(spec))


def rates_all_years(offences: DataFrame, population: DataFrame,
                    spec: RateSpec = DEFAULT) -> DataFrame:
    """The rate table for every year: one row per state and year with facts."""
    facts = qualifying_facts(offences, spec, None, spec.categories)
    totals = group_sum(facts, ["state", "year"], "crimes", "total_crimes")
    people = state_people(population, None, spec)
    return (add_rate(totals, people, ["state", "year"], spec)
            .select("state", F.col("year").cast("int").alias("year"), "total_crimes",
                    "crimes_per_10k_population"))


def rates_by_category(offences: DataFrame, population: DataFrame,
                      spec: RateSpec = DEFAULT) -> DataFrame:
    """One year's total and rate per state for each category separately."""
    facts = qualifying_facts(offences, spec, spec.year, None)
    totals = group_sum(facts, ["state", "category"], "crimes", "total_crimes")
    people = state_people(population, spec.year, spec)
    return (add_rate(totals, people, ["state"], spec)
            .select("state", "category", "total_crimes", "crimes_per_10k_population"))


def rate_ranking(rates: DataFrame) -> DataFrame:
    """Positions 1..n by rate, highest first, missing last, ties by state.

    The order is total (states are unique), so positions have no gaps or
    repeats; they are assigned across range partitions, never in one task.
    """
    order = [F.col("crimes_per_10k_population").desc_nulls_last(), F.col("state").asc()]
    ranked = global_positions(rates, order)
    return ranked.select("position", "state", "total_crimes", "crimes_per_10k_population")


def rate_extent(rates: DataFrame) -> DataFrame:
    """Least and greatest non-null rate and the counts of valid and missing rates."""
    return measure_extent(rates, "crimes_per_10k_population").select(
        F.col("min_value").alias("min_rate"), F.col("max_value").alias("max_rate"),
        "n_valid", "n_missing")


def rate_change_year_over_year(panel: DataFrame) -> DataFrame:
    """Each state-year against the same state's previous year (where it exists)."""
    years = Window.partitionBy("state").orderBy("year")
    j = panel.select("*", F.lag("year").over(years).alias("_prev_year"),
                     F.lag("total_crimes").over(years).alias("_prev_total"),
                     F.lag("crimes_per_10k_population").over(years).alias("_prev_rate"))
    j = j.filter(F.col("_prev_year") == F.col("year") - 1)
    change = F.col("crimes_per_10k_population") - F.col("_prev_rate")
    return j.select(
        "state", "year",
        (F.col("total_crimes") - F.col("_prev_total")).alias("total_change"),
        change.alias("rate_change"),
        (F.try_divide(change, F.col("_prev_rate")) * F.lit(100.0)).alias("pct_change"))


def crime_band(rate: Column | str) -> tuple[Column, Column, Column]:
    """Band index, label and colour of a rounded rate; all null for a null rate."""
    idx = threshold_index(rate, CRIME_BAND_CUTS)
    return idx, pick(CRIME_BAND_LABELS, idx), pick(CRIME_BAND_COLOURS, idx)


def banded_rates_history(panel: DataFrame) -> DataFrame:
    """Band and colour of every state-year, and whether the band changed."""
    _, label, colour = crime_band("crimes_per_10k_population")
    banded = panel.select("state", "year", "crimes_per_10k_population",
                          label.alias("crime_band"), colour.alias("band_colour"))
    years = Window.partitionBy("state").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    j = banded.withColumn("_prev_band", F.when(follows, F.lag("crime_band").over(years)))
    return j.select("state", "year", "crimes_per_10k_population", "crime_band",
                    "band_colour",
                    F.when(F.col("crime_band").isNotNull() & F.col("_prev_band").isNotNull(),
                           F.col("crime_band") != F.col("_prev_band")).alias("band_changed"))


def national_rate_comparison(offences: DataFrame, population: DataFrame,
                             spec: RateSpec = DEFAULT) -> DataFrame:
    """Each state's rate against the national rate from the national subtotals."""
    rows = offences.filter(
        F.col("state").isNotNull() & is_state_subtotal(spec)
        & F.col("category").isin(list(spec.categories)) & iso_date_in_year("date", spec.year))
    totals = group_sum(rows, ["state"], "crimes", "total_crimes")
    # One row a state: written once, so that the national row is looked up without another scan.
    rates = Workspace(offences.sparkSession, "national_rate").save(
        add_rate(totals, state_people(population, spec.year, spec), ["state"], spec), "rates")
    is_national = F.col("state") == F.lit(spec.national)
    national_rate = rates.filter(is_national).agg(F.max("crimes_per_10k_population")).scalar()
    # Without national rows the total is 0, and so is the rate wherever the nation has people.
    people = state_people(population, spec.year, spec).filter(is_national).agg(F.max("people")).scalar()
    out = rates.filter(~is_national).withColumn("national_rate", F.coalesce(
        national_rate, round_half_even(rate_per(F.lit(0), people, spec.per), 2)))
    return out.select(
        "state", "crimes_per_10k_population", "national_rate",
        F.try_divide(F.col("crimes_per_10k_population"), F.col("national_rate"))
        .alias("ratio"))


def district_totals(offences: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """One year's total per (state, district) from the stored type subtotals."""
    facts = offences.filter(
        is_state_row(spec) & (F.col("district") != F.lit(spec.district_total))
        & (F.col("type") == F.lit(spec.type_total))
        & F.col("category").isin(list(spec.categories))
        & iso_date_in_year("date", spec.year))
    return group_sum(facts, ["state", "district"], "crimes", "total_crimes")


def district_rates(offences: DataFrame, district_population: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """One year's total and rounded rate per (state, district); same-named districts of two states stay apart."""
    keys = ["state", "district"]
    latest = (district_population.filter(is_population_total(spec) & iso_date_in_year("date", spec.year))
              .groupBy(*keys).agg(F.max_by("population", "row_no").alias("_population")))
    people = latest.select(*keys, scale_units("_population", spec.population_unit).alias("people"))
    return add_rate(district_totals(offences, spec), people, keys, spec).select(
        *keys, "total_crimes", "people", "crimes_per_10k_population")


def offence_type_mix(offences: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Share of each detail type within its category per state, from state subtotals."""
    facts = offences.filter(
        is_state_row(spec) & (F.col("district") == F.lit(spec.district_total))
        & (F.col("type") != F.lit(spec.type_total)) & F.col("category").isNotNull()
        & iso_date_in_year("date", spec.year))
    by_type = group_sum(facts, ["state", "category", "type"], "crimes")
    per_cat = by_type.groupBy("state", "category").agg(F.sum("crimes").alias("_cat"))
    j = by_type.join(per_cat, ["state", "category"])
    return j.select("state", "category", "type", "crimes",
                    F.try_divide(F.col("crimes").cast("double"),
                                 F.col("_cat").cast("double")).alias("share"))


def population_coverage(offences: DataFrame, population: DataFrame,
                        spec: RateSpec = DEFAULT) -> DataFrame:
    """States with facts but no usable population, and the reverse."""
    fact_states = (qualifying_facts(offences, spec, spec.year, spec.categories)
                   .select("state").distinct())
    pop_states = (state_people(population, spec.year, spec)
                  .filter(F.col("people").isNotNull() & (F.col("people") != 0))
                  .select("state"))
    facts_only = fact_states.join(pop_states, "state", "left_anti")
    pop_only = (pop_states.filter(F.col("state") != F.lit(spec.national))
                .join(fact_states, "state", "left_anti"))
    return (facts_only.select(F.lit("facts_only").alias("side"), "state")
            .unionByName(pop_only.select(F.lit("population_only").alias("side"), "state")))


# ---------------------------------------------------------------- from tables

def regional_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return regional_rates(t.offence_counts, t.population_counts)


def filter_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_funnel(Tables(spark, tables_dir).offence_counts)


def rate_ranking_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_ranking(regional_rates_from_tables(spark, tables_dir))


def measure_extent_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_extent(regional_rates_from_tables(spark, tables_dir))


def rates_all_years_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rates_all_years(t.offence_counts, t.population_counts)


def rates_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rates_by_category(t.offence_counts, t.population_counts)


def rate_change_year_over_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_change_year_over_year(rates_all_years_from_tables(spark, tables_dir))


def banded_rates_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banded_rates_history(rates_all_years_from_tables(spark, tables_dir))


def national_rate_comparison_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return national_rate_comparison(t.offence_counts, t.population_counts)


def district_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_totals(Tables(spark, tables_dir).offence_counts)


def district_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return district_rates(t.offence_counts, t.district_population)


def offence_type_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offence_type_mix(Tables(spark, tables_dir).offence_counts)


def population_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return population_coverage(t.offence_counts, t.population_counts)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over views named after the input tables; tests compare the
# jobs above with them.

ISO_DATE_SQL = ("(length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
                " AND try_cast({c} AS DATE) IS NOT NULL)")
ISO_2016_SQL = ISO_DATE_SQL.format(c="date") + " AND year(try_cast(date AS DATE)) = 2016"

PEOPLE_BY_YEAR_SQL = f"""
SELECT state, year(try_cast(date AS DATE)) AS year,
       arg_max_null(population, row_no) * 1000.0 AS people
FROM population_counts
WHERE sex = 'both' AND age = 'overall' AND ethnicity = 'overall' AND state IS NOT NULL
  AND {ISO_DATE_SQL.format(c='date')}
GROUP BY ALL
"""

STATE_FACTS_SQL = f"""
SELECT state, year(try_cast(date AS DATE)) AS year, category, crimes
FROM offence_counts
WHERE state IS NOT NULL AND state <> 'Veloria' AND district = 'All' AND type = 'all'
  AND {ISO_DATE_SQL.format(c='date')}
"""

RATE_SQL = "round_even(total_crimes / nullif(people, 0) * 10000 * 100, 0) / 100"

REGIONAL_RATES_SQL = f"""
WITH f AS (
  SELECT state, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS total_crimes
  FROM ({STATE_FACTS_SQL}) WHERE year = 2016 AND category IN ('assault', 'property')
  GROUP BY state),
p AS (SELECT state, people FROM ({PEOPLE_BY_YEAR_SQL}) WHERE year = 2016)
SELECT f.state, f.total_crimes, {RATE_SQL} AS crimes_per_10k_population
FROM f LEFT JOIN p USING (state)
"""

FILTER_FUNNEL_SQL = f"""
WITH s AS (
  SELECT count(*) AS s0,
    count(*) FILTER (WHERE state IS DISTINCT FROM 'Veloria') AS s1,
    count(*) FILTER (WHERE state IS DISTINCT FROM 'Veloria' AND district = 'All') AS s2,
    count(*) FILTER (WHERE state IS DISTINCT FROM 'Veloria' AND district = 'All'
                     AND type = 'all') AS s3,
    count(*) FILTER (WHERE state IS DISTINCT FROM 'Veloria' AND district = 'All'
                     AND type = 'all' AND {ISO_2016_SQL}) AS s4,
    count(*) FILTER (WHERE state IS DISTINCT FROM 'Veloria' AND district = 'All'
                     AND type = 'all' AND {ISO_2016_SQL}
                     AND category IN ('assault', 'property')) AS s5
  FROM offence_counts)
SELECT 0 AS step, 'input' AS name, s0 AS n_rows FROM s UNION ALL
SELECT 1, 'not_national', s1 FROM s UNION ALL
SELECT 2, 'district_all', s2 FROM s UNION ALL
SELECT 3, 'type_all', s3 FROM s UNION ALL
SELECT 4, 'year', s4 FROM s UNION ALL
SELECT 5, 'categories', s5 FROM s
"""

RATE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY crimes_per_10k_population DESC NULLS LAST,
                               state) AS INTEGER) AS position,
       state, total_crimes, crimes_per_10k_population
FROM ({REGIONAL_RATES_SQL})
"""

MEASURE_EXTENT_SQL = f"""
SELECT min(crimes_per_10k_population) AS min_rate, max(crimes_per_10k_population) AS max_rate,
       count(crimes_per_10k_population) AS n_valid,
       count(*) - count(crimes_per_10k_population) AS n_missing
FROM ({REGIONAL_RATES_SQL})
"""

RATES_ALL_YEARS_SQL = f"""
WITH f AS (
  SELECT state, year, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS total_crimes
  FROM ({STATE_FACTS_SQL}) WHERE category IN ('assault', 'property')
  GROUP BY state, year)
SELECT f.state, CAST(f.year AS INTEGER) AS year, f.total_crimes,
       {RATE_SQL} AS crimes_per_10k_population
FROM f LEFT JOIN ({PEOPLE_BY_YEAR_SQL}) p USING (state, year)
"""

RATES_BY_CATEGORY_SQL = f"""
WITH f AS (
  SELECT state, category, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS total_crimes
  FROM ({STATE_FACTS_SQL}) WHERE year = 2016 AND category IS NOT NULL
  GROUP BY state, category),
p AS (SELECT state, people FROM ({PEOPLE_BY_YEAR_SQL}) WHERE year = 2016)
SELECT f.state, f.category, f.total_crimes, {RATE_SQL} AS crimes_per_10k_population
FROM f LEFT JOIN p USING (state)
"""

RATE_CHANGE_YEAR_OVER_YEAR_SQL = f"""
WITH r AS ({RATES_ALL_YEARS_SQL})
SELECT c.state, c.year, c.total_crimes - p.total_crimes AS total_change,
       c.crimes_per_10k_population - p.crimes_per_10k_population AS rate_change,
       (c.crimes_per_10k_population - p.crimes_per_10k_population)
         / nullif(p.crimes_per_10k_population, 0) * 100 AS pct_change
FROM r c JOIN r p ON c.state = p.state AND c.year = p.year + 1
"""

BAND_SQL = """CASE WHEN {r} IS NULL THEN NULL WHEN {r} < 25 THEN '{a}' WHEN {r} < 40 THEN '{b}'
  WHEN {r} < 80 THEN '{c}' ELSE '{d}' END"""


def _band_sql(r: str, values) -> str:
    return BAND_SQL.format(r=r, a=values[0], b=values[1], c=values[2], d=values[3])


BANDED_RATES_HISTORY_SQL = f"""
WITH b AS (
  SELECT state, year, crimes_per_10k_population,
         {_band_sql('crimes_per_10k_population', CRIME_BAND_LABELS)} AS crime_band,
         {_band_sql('crimes_per_10k_population', CRIME_BAND_COLOURS)} AS band_colour
  FROM ({RATES_ALL_YEARS_SQL}))
SELECT c.state, c.year, c.crimes_per_10k_population, c.crime_band, c.band_colour,
       CASE WHEN c.crime_band IS NULL OR p.crime_band IS NULL THEN NULL
            ELSE c.crime_band <> p.crime_band END AS band_changed
FROM b c LEFT JOIN b p ON c.state = p.state AND c.year = p.year + 1
"""

NATIONAL_RATE_COMPARISON_SQL = f"""
WITH n AS (
  SELECT CAST(coalesce(sum(crimes), 0) AS BIGINT) AS total_crimes,
         (SELECT max(people) FROM ({PEOPLE_BY_YEAR_SQL})
          WHERE year = 2016 AND state = 'Veloria') AS people
  FROM offence_counts
  WHERE state = 'Veloria' AND district = 'All' AND type = 'all'
    AND category IN ('assault', 'property') AND {ISO_2016_SQL}),
nr AS (SELECT {RATE_SQL} AS national_rate FROM n)
SELECT r.state, r.crimes_per_10k_population, nr.national_rate,
       r.crimes_per_10k_population / nullif(nr.national_rate, 0) AS ratio
FROM ({REGIONAL_RATES_SQL}) r, nr
"""

DISTRICT_TOTALS_SQL = f"""
SELECT state, district, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS total_crimes
FROM offence_counts
WHERE state IS NOT NULL AND state <> 'Veloria' AND district <> 'All' AND type = 'all'
  AND category IN ('assault', 'property') AND {ISO_2016_SQL}
GROUP BY state, district
"""

OFFENCE_TYPE_MIX_SQL = f"""
WITH t AS (
  SELECT state, category, type, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS crimes
  FROM offence_counts
  WHERE state IS NOT NULL AND state <> 'Veloria' AND district = 'All' AND type <> 'all'
    AND category IS NOT NULL AND {ISO_2016_SQL}
  GROUP BY state, category, type)
SELECT state, category, type, crimes,
       crimes / nullif(sum(crimes) OVER (PARTITION BY state, category), 0) AS share
FROM t
"""

POPULATION_COVERAGE_SQL = f"""
WITH fs AS (SELECT DISTINCT state FROM ({STATE_FACTS_SQL})
            WHERE year = 2016 AND category IN ('assault', 'property')),
ps AS (SELECT state FROM ({PEOPLE_BY_YEAR_SQL})
       WHERE year = 2016 AND people IS NOT NULL AND people <> 0)
SELECT 'facts_only' AS side, state FROM fs WHERE state NOT IN (SELECT state FROM ps)
UNION ALL
SELECT 'population_only', state FROM ps
WHERE state <> 'Veloria' AND state NOT IN (SELECT state FROM fs)
"""


def state_rate_trend(panel: DataFrame) -> DataFrame:
    """Least-squares slope of each state's yearly rate, for a map of rising and falling states.

    One grouped pass of sums per state (partial-aggregated before the shuffle):
    ``slope_per_year`` is null with fewer than two rated years.
    """
    rated = panel.filter(F.col("crimes_per_10k_population").isNotNull())
    x = F.col("year").cast("double")
    y = F.col("crimes_per_10k_population")
    g = rated.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    n = F.col("n").cast("double")
    denominator = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n") >= 2, F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"),
                                                 denominator))
    return g.select("state", F.col("n").cast("int").alias("n_years"),
                    F.col("first_year").cast("int").alias("first_year"),
                    F.col("last_year").cast("int").alias("last_year"),
                    slope.alias("slope_per_year"),
                    (F.col("sy") / n).alias("mean_rate"))


def state_rate_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_rate_trend(rates_all_years_from_tables(spark, tables_dir))

DISTRICT_RATES_SQL = f"""
WITH people AS (
  SELECT state, district, population * 1000.0 AS people, row_number() OVER (
           PARTITION BY state, district ORDER BY row_no DESC) AS rn
  FROM district_population
  WHERE sex = 'both' AND age = 'overall' AND ethnicity = 'overall'
    AND {ISO_DATE_SQL.format(c='date')} AND year(try_cast(date AS DATE)) = 2016)
SELECT t.state, t.district, t.total_crimes, people,
       round_even(total_crimes / nullif(people, 0) * 10000.0 * 100, 0) / 100 AS crimes_per_10k_population
FROM ({DISTRICT_TOTALS_SQL}) t
LEFT JOIN people p ON p.rn = 1 AND p.state = t.state AND p.district = t.district
"""
