"""The rate job on a small hand-written fact and population table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regionstats.plans import rates
from regionstats.sources.tables import OFFENCE_COUNTS, POPULATION_COUNTS

LOADED = dt.datetime(2017, 2, 1)

# Invented offence rows: a national row, subtotals beside detail rows, another
# year, a quoted name, an all-null group, a state without population, a zero
# population, a null state and a misspelt subtotal marker.
FACTS = [
    ("o1", "Nation", "All", "assault", "all", "2016-01-01", 9999),
    ("o2", "North", "All", "assault", "all", "2016-01-01", 100),
    ("o2", "North", "All", "property", "all", "2016-01-01", 400),
    ("o2", "North", "Harbour", "assault", "all", "2016-01-01", 60),
    ("o2", "North", "All", "property", "theft", "2016-01-01", 300),
    ("o2", "North", "All", "assault", "all", "2017-01-01", 777),
    ("o2", "North", "All", "fraud", "all", "2016-01-01", 55),
    ("o3", "South, Upper", "All", "assault", "all", "2016-12-31", 1),
    ("o4", "Blank", "All", "assault", "all", "2016-01-01", None),
    ("o5", "Unlisted", "All", "property", "all", "2016-01-01", 7),
    ("o6", "Deserted", "All", "property", "all", "2016-01-01", 3),
    ("o7", None, "All", "assault", "all", "2016-01-01", 5),
    ("o2", "North", "All ", "assault", "all", "2016-01-01", 1000),
    ("o2", "North", "All", "assault", "all", " 2016-01-01", 1000),
    ("o2", "North", "All", "assault", "all", "2016/01/01", 1000),
]

POPULATION = [
    (1, "North", "2016-01-01", "both", "overall", "overall", 150.0),
    (2, "North", "2016-01-01", "both", "overall", "overall", 200.0),
    (3, "North", "2016-01-01", "female", "overall", "overall", 99.0),
    (4, "North", "2015-01-01", "both", "overall", "overall", 190.0),
    (5, "South, Upper", "2016-01-01", "both", "overall", "overall", 80.0),
    (6, "Blank", "2016-01-01", "both", "overall", "overall", 10.0),
    (7, "Deserted", "2016-01-01", "both", "overall", "overall", 0.0),
    (8, "Quiet", "2016-01-01", "both", "overall", "overall", 30.0),
]


def _tables(spark):
    facts = spark.createDataFrame([r + (LOADED,) for r in FACTS], OFFENCE_COUNTS)
    pop = spark.createDataFrame(POPULATION, POPULATION_COUNTS)
    return facts, pop


def test_regional_rates_rules(spark):
    facts, pop = _tables(spark)
    spec = rates.RateSpec(national="Nation")
    got = {r.state: (r.total_crimes, r.crimes_per_10k_population)
           for r in rates.regional_rates(facts, pop, spec).collect()}
    assert got == {
        "Blank": (0, 0.0),
        "Deserted": (3, None),
        "North": (500, 25.0),
        "South, Upper": (1, 0.12),
        "Unlisted": (7, None),
    }


def test_filter_funnel_counts(spark):
    facts, _ = _tables(spark)
    spec = rates.RateSpec(national="Nation")
    rows = rates.rate_funnel(facts, spec).orderBy("step").collect()
    assert [r.name for r in rows] == ["input", "not_national", "district_all", "type_all",
                                      "year", "categories"]
    assert [r.n_rows for r in rows] == [15, 14, 12, 11, 8, 7]


def test_null_population_value_wins_when_latest(spark):
    facts, _ = _tables(spark)
    pop = spark.createDataFrame(
        [(1, "North", "2016-01-01", "both", "overall", "overall", 200.0),
         (2, "North", "2016-07-01", "both", "overall", "overall", None)], POPULATION_COUNTS)
    spec = rates.RateSpec(national="Nation")
    row = rates.regional_rates(facts, pop, spec).filter(F.col("state") == "North").first()
    assert row.total_crimes == 500 and row.crimes_per_10k_population is None


def test_rate_ranking_orders_missing_last(spark):
    facts, pop = _tables(spark)
    spec = rates.RateSpec(national="Nation")
    rows = rates.rate_ranking(rates.regional_rates(facts, pop, spec)).orderBy("position").collect()
    assert [r.state for r in rows] == ["North", "South, Upper", "Blank", "Deserted", "Unlisted"]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]


def test_all_years_matches_single_year(spark):
    facts, pop = _tables(spark)
    spec = rates.RateSpec(national="Nation")
    one = {tuple(r) for r in rates.regional_rates(facts, pop, spec).collect()}
    panel = rates.rates_all_years(facts, pop, spec).filter("year = 2016").drop("year")
    assert {tuple(r) for r in panel.collect()} == one


def test_band_edges(spark):
    df = spark.createDataFrame([(x,) for x in [24.99, 25.0, 39.99, 40.0, 80.0, None]],
                               "crimes_per_10k_population double")
    _, label, colour = rates.crime_band("crimes_per_10k_population")
    got = [(r.l, r.c) for r in df.select(label.alias("l"), colour.alias("c")).collect()]
    assert got == [("Low (<25)", "#fdfd96"), ("Moderate (25-40)", "#f8b4b4"),
                   ("Moderate (25-40)", "#f8b4b4"), ("High (>40)", "#e53935"),
                   ("Very High (>80)", "#7f0000"), (None, None)]
