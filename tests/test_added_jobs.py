"""Rate trends and weekly case rates against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from regionstats.plans import rates, world_map


def test_state_rate_trend(spark):
    # made-up states and rates for the test
    panel = spark.createDataFrame(
        [("A", 2012, 100, 1.0), ("A", 2013, 100, 3.0), ("A", 2014, 100, 4.0),
         ("B", 2012, 5, None), ("B", 2013, 5, 2.0), ("C", 2016, 1, None)],
        "state string, year int, total_crimes long, crimes_per_10k_population double")
    got = {r.state: r for r in rates.state_rate_trend(panel).collect()}
    assert got["A"].slope_per_year == pytest.approx(np.polyfit([2012, 2013, 2014],
                                                               [1, 3, 4], 1)[0])
    assert (got["A"].n_years, got["A"].first_year, got["A"].last_year) == (3, 2012, 2014)
    assert got["B"].slope_per_year is None and got["B"].mean_rate == 2.0
    assert "C" not in got


def test_case_weekly_rates(spark):
    d = dt.date(2020, 10, 1)
    # made-up countries and counts for the test
    rows = [("X", d, 10, 1000), ("X", d + dt.timedelta(days=3), 20, 1000),
            ("X", d + dt.timedelta(days=8), 50, 1000), ("X", d + dt.timedelta(days=10), 55, None),
            ("Y", d, 1, 0)]
    snap = spark.createDataFrame(rows, "country string, report_date date, confirmed long, "
                                       "population long")
    got = {(r.country, r.report_date): (r.new_confirmed, r.rate)
           for r in world_map.case_weekly_rates(snap).collect()}
    assert got[("X", d)] == (None, None)
    assert got[("X", d + dt.timedelta(days=8))] == (40, pytest.approx(40 / 1000 * 100000))
    assert got[("X", d + dt.timedelta(days=10))] == (35, None)
    assert got[("Y", d)] == (None, None)
