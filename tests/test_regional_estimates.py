"""Figures on new boundaries, smoothed rates, fitted populations and near names against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from regionstats.plans.fitted_population import fitted_district_population, fitted_district_population_from_tables
from regionstats.plans.shapes import Shapes
from regionstats.plans.spelling import misspelt_names_from_tables, near_names


def edges_of(rings: dict[int, list[list[tuple[float, float]]]]) -> list[tuple]:
    return [(i, *map(float, (*a, *b))) for i, shape in rings.items() for ring in shape
            for a, b in zip(ring, ring[1:] + ring[:1], strict=True)]


def box(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]


def test_fitted_populations_meet_all_totals(spark, data_root):
    kinds = ("both", "male", "female")
    rows, n = [], 0
    districts = {"A": (10, 4, 5), "B": (30, 29, 0.5), "C": (7, 3, 3), "no women": (5, 5, 0)}
    for name, values in districts.items():
        for sex, value in zip(kinds, values, strict=True):
            rows += [("S", name, "2016-01-01", sex, 1.0, n), ("S", name, "2016-01-01", sex, float(value), n + 1)]
            n += 2
    schema = "state string, district string, date string, sex string, population double, row_no long"
    totals = lambda df: df.withColumns({"age": F.lit("overall"), "ethnicity": F.lit("overall")})
    state = [("S", None, "2016-01-01", sex, v, i) for i, (sex, v) in enumerate(zip(kinds, (100.0, 70.0, 20.0), strict=True))]
    got = fitted_district_population(*(totals(spark.createDataFrame(x, schema)) for x in (rows, state))).collect()
    people = {(r.district, r.sex): r.people for r in got}
    assert len(people) == 6
    for name in "ABC":
        assert people[name, "male"] + people[name, "female"] == pytest.approx(1e5 * districts[name][0] / 47)
    assert sum(v for (_, sex), v in people.items() if sex == "male") == pytest.approx(1e5 * 7 / 9)
    odds = [people[d, "female"] / people[d, "male"] / (districts[d][2] / districts[d][1]) for d in "ABC"]
    assert odds == pytest.approx([odds[0]] * 3)
    assert fitted_district_population_from_tables(spark, f"{data_root}/sf0.001").count() > 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_comparing_all_pairs(spark, data_root):
    rnd = random.Random(8)
    known = ["".join(rnd.choice("abÉ ") for _ in range(rnd.randrange(0, 9))) for _ in range(60)] + ["Long " * 40]
    names = [*known[:5], *("".join(rnd.choice("abÉ ") for _ in range(rnd.randrange(0, 9))) for _ in range(60)), "long " * 39 + "lng  ", None]
    got = near_names(spark.createDataFrame([("x", n) for n in names], "level string, name string"),
                     spark.createDataFrame([("x", n) for n in known], "level string, shape_name string")).collect()
    want = {("x", a, b, edits(a.lower(), b.lower())) for a in names if a is not None and a not in known for b in known}
    assert sorted(map(tuple, got)) == sorted(w for w in want if w[3] <= 2)
    assert misspelt_names_from_tables(spark, f"{data_root}/sf0.01").filter("distance > 2 OR name = shape_name").isEmpty()
