"""District populations by sex, fitted so that they add up to the totals stated for districts and states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.functions.dates import is_iso_date, parse_iso_date
from regionstats.plans.rates import DEFAULT, RateSpec
from regionstats.session import Workspace
from regionstats.sources.tables import Tables

SEXES = ("male", "female")
TOLERANCE = 1e-12
#: Halving the first range of exponents this often leaves nothing to halve.
MOST_STEPS = 80
WIDEST = 60.0


def _current_by_sex(population: DataFrame, keys: list[str], spec: RateSpec) -> DataFrame:
    """``(*keys, year, both, male, female)`` from the latest rows, where all three are above 0."""
    rows = population.filter((F.col("age") == spec.age_total) & (F.col("ethnicity") == spec.ethnicity_total)
                             & F.col("sex").isin(spec.sex_total, *SEXES) & is_iso_date("date"))

    def latest(sex: str) -> Column:
        of_sex = F.col("sex") == sex
        return F.max_by(F.when(of_sex, F.col("population")), F.when(of_sex, F.col("row_no")))

    found = rows.groupBy(*keys, F.year(parse_iso_date("date")).alias("year")).agg(
        latest(spec.sex_total).alias("both"), *(latest(sex).alias(sex) for sex in SEXES))
    return found.filter("both > 0 AND male > 0 AND female > 0").dropna(subset=keys)


def fitted_district_population(districts: DataFrame, states: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """``(state, district, year, sex, people)``: sexes that add up to both levels' totals.

    A state's total is shared out over its districts by their own totals, and over the sexes by the state's. A
    district's split keeps its proportions up to one factor for each sex in the whole state and year. Only the ratio
    of the two factors is free; it is found by Newton's method for all states and years at once, kept inside a
    range that shrinks with every step. A step sums over the districts and keeps one row for each state and year.
    """
    work = Workspace(districts.sparkSession, "fitted_population")
    unit = spec.population_unit
    d = _current_by_sex(districts, ["state", "district"], spec).select(
        "state", "year", "district", F.col("both").alias("own"), "male", "female")
    s = _current_by_sex(states, ["state"], spec).select(
        "state", "year", (unit * F.col("both")).alias("total"), (F.col("male") / (F.col("male") + F.col("female"))).alias("men"))
    sums = d.groupBy("state", "year").agg(F.sum("own").alias("sum"))
    s = work.save(s.join(sums, ["state", "year"]), "states")
    d = work.save(d.join(s, ["state", "year"]).select(
        "state", "year", "district", (F.col("total") * F.col("own") / F.col("sum")).alias("people"), "male", "female"), "districts")
    # the factor of women for one of men is exp(x)
    ratio = s.select("state", "year", (F.col("total") * F.col("men")).alias("men"), F.lit(0.0).alias("x"),
                     F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"))
    women = F.exp("x") * F.col("female")
    men_share = F.col("male") / (F.col("male") + women)
    for _ in range(MOST_STEPS):
        met = d.join(ratio, ["state", "year"]).groupBy("state", "year", "men", "x", "low", "high").agg(
            (F.sum(F.col("people") * men_share) - F.col("men")).alias("over"),
            F.sum(F.col("people") * men_share * (1 - men_share)).alias("slope"))
        low = F.when(F.col("over") > 0, F.col("x")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("high")).otherwise(F.col("x"))
        step = F.col("x") + F.try_divide("over", "slope")
        done = F.abs("over") <= TOLERANCE * F.col("men")
        ratio = work.save(met.select("state", "year", "men", "over", step.alias("step"), "x", low.alias("low"), high.alias("high"),
                                     done.alias("done")).select(
            "state", "year", "men", F.when(F.col("done"), F.col("x")).when((F.col("step") > F.col("low")) & (
                F.col("step") < F.col("high")), F.col("step")).otherwise((F.col("low") + F.col("high")) / 2).alias("x"),
            "low", "high", "done"), "ratio")
        if ratio.filter("NOT done").isEmpty():
            break
    men = F.col("people") * men_share
    split = F.array(F.struct(F.lit("male").alias("sex"), men.alias("people")),
                    F.struct(F.lit("female").alias("sex"), (F.col("people") * women / (F.col("male") + women)).alias("people")))
    return work.finish(d.join(ratio.select("state", "year", "x"), ["state", "year"]).select(
        "state", "district", F.col("year").cast("int"), F.inline(split)))


def fitted_district_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fitted_district_population(t.district_population, t.population_counts)
