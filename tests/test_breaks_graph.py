"""Class breaks and connected components against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from regionstats.operators.breaks import approx_quantile_cuts, natural_breaks
from regionstats.operators.graph import component_labels, connected_components


def _brute_breaks(values, k):
    xs = sorted(set(values))
    k = min(k, len(xs))
    best = None
    for cuts in itertools.combinations(range(1, len(xs)), k - 1):
        bounds = (0,) + cuts + (len(xs),)
        cost = 0.0
        for a, b in zip(bounds, bounds[1:]):
            cls = [v for v in values if xs[a] <= v <= xs[b - 1]]
            m = sum(cls) / len(cls)
            cost += sum((v - m) ** 2 for v in cls)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, bounds)
    return [(xs[a], xs[b - 1]) for a, b in zip(best[1], best[1][1:])]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_natural_breaks_are_optimal(spark, seed):
    rnd = random.Random(seed)
    values = [round(rnd.uniform(0, 50), 1) for _ in range(14)] + [7.0, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "r double")
    got = natural_breaks(df, "r", 4).orderBy("class_index").collect()
    assert [(r.lower, r.upper) for r in got] == _brute_breaks(values, 4)
    assert sum(r.n_values for r in got) == len(values)


def test_natural_breaks_few_values(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "r double")
    got = natural_breaks(df, "r", 4).orderBy("class_index").collect()
    assert [(r.lower, r.upper, r.n_values) for r in got] == [(1.0, 1.0, 2), (2.0, 2.0, 1)]


def test_quantile_cuts_within_rank_error(spark):
    values = [float(i % 97) for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    srt = sorted(values)
    for row in approx_quantile_cuts(df, "r").collect():
        assert row.cut in values
        rank = sum(1 for v in srt if v <= row.cut)
        assert abs(rank - row.q * len(values)) <= 0.01 * len(values) + 1
    empty = approx_quantile_cuts(df.filter(F.lit(False)), "r").collect()
    assert [(r.q, r.cut) for r in empty] == [(0.25, None), (0.5, None), (0.75, None)]


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (5, 5), (4, 99)]
    nodes = [1, 2, 3, 4, 5, 10, 11, 12]
    n = spark.createDataFrame([(x,) for x in nodes], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(n, e).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 10: 10, 11: 10, 12: 12}


@pytest.mark.parametrize("local_links", [50, 1_000_000])
def test_long_path_is_one_component(spark, local_links):
    ids = list(range(1000))
    random.Random(4).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(2000, 2001)], "src long, dst long")
    got = {r.id: r.component for r in component_labels(links, local_links).collect()}
    assert got == {**{i: 0 for i in range(1000)}, 2000: 2000, 2001: 2000}


def test_components_without_links(spark):
    links = spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")
    assert component_labels(links).collect() == []
