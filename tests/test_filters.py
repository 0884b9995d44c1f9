"""Row filters, date texts and class labels on small tables with missing values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from regionstats.functions.classify import label_bands
from regionstats.functions.dates import extract_year, parse_date
from regionstats.operators import filters
from regionstats.operators.aggregates import distinct_values
from regionstats.plans.state_map import write_layers

ROWS = [(1, "All", "all", "2016-01-01", 1.0), (2, "All", "theft", "2016-12-31", math.nan), (3, "all", "all", "2016-02-30", None),
        (4, None, "all", "2017-01-01", 0.0), (5, "All ", None, None, -2.0)]


@pytest.fixture(scope="module")
def counts(spark):
    return spark.createDataFrame(ROWS, "id int, district string, type string, date string, rate double")


def ids(df):
    return sorted(r.id for r in df.collect())


def test_filters_match_exactly_and_never_null(counts):
    assert ids(filters.filter_equal(counts, "district", "All")) == [1, 2]
    assert ids(filters.filter_not_equal(counts, "district", "All")) == [3, 4, 5]
    assert ids(filters.slice_dimensions(counts, {"district": "All", "type": "all"})) == [1]
    assert ids(filters.slice_dimensions(counts, {})) == [1, 2, 3, 4, 5]
    assert ids(filters.filter_in(counts, "type", ["theft", "fraud"])) == [2]
    assert ids(filters.filter_in(counts, "type", [])) == []
    assert ids(filters.drop_invalid(counts, "rate")) == [1, 4, 5]


def test_year_filter_on_texts_and_dates(counts):
    assert ids(filters.filter_year(counts, "date", 2016)) == [1, 2]
    dated = counts.withColumn("date", parse_date("date"))
    assert ids(filters.filter_year(dated, "date", 2016, text=False)) == [1, 2]
    years = {r.id: (r.date, r.year) for r in dated.withColumn("year", extract_year("date")).collect()}
    assert years[2] == (dt.date(2016, 12, 31), 2016) and years[3] == years[5] == (None, None)


def test_distinct_values_hold_null_once(counts):
    assert sorted((r[0] for r in distinct_values(counts.union(counts), "type").collect()), key=str) == [None, "all", "theft"]


def test_band_labels_at_their_cuts(spark):
    values = spark.createDataFrame([(0.0,), (10.0,), (19.9,), (20.0,), (None,)], "v double")
    band = label_bands("v", [10, 20], ["low", "middle", "high"])
    assert [r[0] for r in values.select(band).collect()] == ["low", "middle", "middle", "high", None]
    with pytest.raises(ValueError, match="one more label"):
        label_bands("v", [10], ["low"])


def test_layers_replace_earlier_output(spark, tmp_path):
    for n in (3, 2):
        write_layers({"legend": spark.range(n), "labels": spark.range(n).select(F.lit("a").alias("text"))}, f"{tmp_path}/map/")
    assert [spark.read.parquet(f"{tmp_path}/map/{name}").count() for name in ("legend", "labels")] == [2, 2]
