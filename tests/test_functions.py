"""Column expressions: dates, rounding, classes, formatting and projections."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from regionstats.functions import classify, dates, names, numbers
from regionstats.functions.projections import Mercator, equal_earth_uv


def test_iso_dates_read_exactly(spark):
    texts = ["2016-01-01", "2016-02-29", "2015-02-29", "2016-1-1", " 2016-01-01",
             "2016-01-01 ", "2016/01/01", "01-01-2016", "2016", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.ok for r in df.select(dates.is_iso_date("d").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, False, False,
                   False]
    in_year = [r.ok for r in df.select(dates.iso_date_in_year("d", 2016).alias("ok")).collect()]
    assert in_year[:3] == [True, True, False]


def test_round_half_even_like_pandas(spark):
    df = spark.createDataFrame([(x,) for x in [0.125, 0.545, 0.575, 1.005, 1.015]], "x double")
    got = [r.y for r in df.select(numbers.round_half_even("x", 2).alias("y")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.0, 1.01]


def test_rate_zero_and_null_denominator(spark):
    df = spark.createDataFrame([(5, 0.0), (5, None), (5, 2.0)], "n long, d double")
    got = [r.r for r in df.select(numbers.rate_per("n", "d", 10).alias("r")).collect()]
    assert got == [None, None, 25.0]


def test_threshold_classes_with_nan_and_null(spark):
    df = spark.createDataFrame([(x,) for x in [24.99, 25.0, 39.99, 40.0, 80.0, None,
                                                float("nan")]], "x double")
    idx, _ = classify.threshold_class("x", (25, 40, 80), ("a", "b", "c", "d"))
    assert [r.i for r in df.select(idx.alias("i")).collect()] == [0, 1, 1, 2, 3, None, None]
    zero = classify.threshold_index("x", (25, 40, 80), missing_as=0)
    assert df.select(zero.alias("i")).collect()[5].i == 0


def test_log_position(spark):
    df = spark.createDataFrame([(x,) for x in [0.1, 10.0, 1000.0, 0.0, None]], "x double")
    got = [r.p for r in df.select(classify.log_position(
        "x", F.lit(0.1), F.lit(1000.0)).alias("p")).collect()]
    assert got[:3] == pytest.approx([0.0, 0.5, 1.0], abs=1e-9)
    assert got[3:] == [None, None]


def test_display_texts(spark):
    df = spark.createDataFrame([(35.1, 1234567), (1.005, None), (None, 12)], "r double, t long")
    rows = df.select(numbers.fixed_decimals("r").alias("a"),
                     numbers.thousands("t").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("35.10", "1,234,567"), ("1.00", None), (None, "12")]


def test_recode_and_loose_key(spark):
    # made-up place names for the test
    df = spark.createDataFrame([("KualaX",), ("Other",), (None,)], "n string")
    got = [r.n for r in df.select(names.recode_names("n", {"KualaX": "Kuala X"}).alias("n"))
           .collect()]
    assert got == ["Kuala X", "Other", None]
    df2 = spark.createDataFrame([("St. Upper Vale",)], "n string")
    assert df2.select(names.loose_key("n").alias("k")).first().k == "stuppervale"


def test_mercator_control_points(spark):
    pts = [(109.5, 4.0, 390.0, 300.0), (103.45, 1.85, 157.696677, 382.666642),
           (117.0, 5.4, 677.979327, 246.061128), (0.0, 86.0, None, None)]
    df = spark.createDataFrame([p[:2] for p in pts], "lon double, lat double")
    x, y = Mercator().xy("lon", "lat")
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    for r, p in zip(rows, pts):
        if p[2] is None:
            assert r.x is None and r.y is None
        else:
            assert r.x == pytest.approx(p[2], abs=1e-5) and r.y == pytest.approx(p[3], abs=1e-5)


def test_equal_earth_control_points(spark):
    pts = [(180.0, 0.0, 2.706630, 0.0), (0.0, 90.0, 0.0, 1.317363),
           (90.0, 45.0, 1.159854, 0.860231)]
    df = spark.createDataFrame([p[:2] for p in pts], "lon double, lat double")
    u, v = equal_earth_uv("lon", "lat")
    for r, p in zip(df.select(u.alias("u"), v.alias("v")).collect(), pts):
        assert r.u == pytest.approx(p[2], abs=1e-5) and r.v == pytest.approx(p[3], abs=1e-5)
    assert not math.isnan(pts[0][2])


def test_ordinal_class_and_flags(spark):
    df = spark.createDataFrame([("b",), ("z",), (None,)], "label string")
    pos, col = classify.ordinal_class("label", ["a", "b", "c"], ["#1", "#2", "#3"])
    got = [(r.p, r.c) for r in df.select(pos.alias("p"), col.alias("c")).collect()]
    assert got == [(1, "#2"), (None, None), (None, None)]
    flags = [r.f for r in df.select(names.flag_members("label", ["b"]).alias("f")).collect()]
    assert flags == [1, 0, 0]


def test_column_steps(spark):
    from regionstats.operators import columns
    # made-up shapes for the test
    df = spark.createDataFrame([(1, {"NAME": "West"}, 3.0), (2, {"NAME": "East"}, None),
                                (3, {}, 5.0)], "id int, properties map<string,string>, v double")
    out = columns.nested_field(df, "properties.NAME", "name")
    out = columns.derive_columns(out, {"w": F.col("v") * 2, "w2": F.col("w") + 1})
    out = columns.select_rename(out, {"id": "key", "name": "name", "w2": "value"})
    rows = columns.sort_by_measure(out, "value", "key").collect()
    assert [tuple(r) for r in rows] == [(3, None, 11.0), (1, "West", 7.0), (2, "East", None)]
