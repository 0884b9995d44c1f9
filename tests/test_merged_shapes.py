"""Merged regions, band outlines and shared arcs against plain versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from regionstats.operators.regions import joined, joined_regions
from regionstats.plans.merged_states import band_outlines, closed_walks
from regionstats.plans.rates import regional_rates
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_OBJECT, banded_regions
from regionstats.plans.topology import run_topojson
from regionstats.sources.tables import Tables


def test_borders_join_small_regions_in_turn():
    assert joined([5, 5, 1, 1], [(0, 1), (1, 2), (0, 2), (2, 3)], enough=5) == [0, 1, 1, 1]
    assert joined([1, 1, 1], [(2, 1), (1, 0)]) == [0, 0, 0]
    assert joined([], []) == []


def test_documents_without_borders_keep_their_features(spark):
    features = spark.createDataFrame([(1, 4, 1.0), (1, 7, 1.0), (2, 0, 1.0)], "doc_id long, feature_index int, size double")
    borders = spark.createDataFrame([(1, 7, 4, 0), (1, 4, 9, 0), (3, 0, 1, 0)], "doc_id long, feature_a int, feature_b int, turn long")
    assert sorted(map(tuple, joined_regions(features, borders).collect())) == [(1, 4, 4), (1, 7, 4), (2, 0, 0)]


@pytest.fixture(scope="module")
def states(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    return t, Shapes(t.boundary_docs, STATE_OBJECT, reused=True)


def test_walks_use_every_line_once_and_close():
    square = [[0, 0, 1, 0], [1, 1, 1, 0], [1, 1, 0, 0]]
    loop = [[5, 5, 5, 5]]
    assert closed_walks(square + loop) == [[0, -2, 2], [3]]
    eight = [[0, 0, 1, 1], [1, 1, 0, 0], [0, 0, 2, 2], [2, 2, 0, 0]]
    assert sorted(i if i >= 0 else -i - 1 for walk in closed_walks(eight) for i in walk) == [0, 1, 2, 3]


def test_band_outlines_keep_the_edges_between_bands(states):
    t, shapes = states
    banded = banded_regions(shapes, t.name_aliases, regional_rates(t.offence_counts, t.population_counts))
    band = {(r.doc_id, r.feature_index): r.crime_band for r in banded.collect()}
    edges = defaultdict(Counter)
    for r in shapes.ring_segments().collect():
        edges[r.doc_id, r.feature_index][frozenset([(r.x1, r.y1), (r.x2, r.y2)])] += 1
    region = {key: {key} for key in edges}
    for r in shapes.adjacency().collect():
        a, b = (r.doc_id, r.feature_a), (r.doc_id, r.feature_b)
        if band[a] == band[b] and region[a] is not region[b]:
            both = region[a] | region[b]
            region.update(dict.fromkeys(both, both))
    wanted = {min(members): members for members in region.values()}
    got = band_outlines(shapes, banded).collect()
    assert {(r.doc_id, r.region_index) for r in got} == set(wanted) and len(got) == len(wanted)
    assert any(r.n_features > 1 for r in got)
    for r in got:
        members = wanted[r.doc_id, r.region_index]
        assert (r.n_features, r.crime_band) == (len(members), band[min(members)]) and r.arcs == sorted(set(r.arcs))
        left = sum((edges[m] for m in members), Counter())
        drawn = Counter(frozenset([tuple(a), tuple(b)]) for ring in r.rings for a, b in zip(ring, ring[1:], strict=False))
        assert all(ring[0] == ring[-1] for ring in r.rings)
        assert {e for e, n in drawn.items() if n % 2} == {e for e, n in left.items() if n % 2}


def rings_of(shapes):
    """Every ring's points in order, without the last."""
    rings = defaultdict(list)
    for r in shapes.ring_vertices().collect():
        rings[r.doc_id, r.object_name, r.feature_index, r.polygon, r.ring].append((r.pos, (r.lon, r.lat)))
    return {key: [p for _, p in sorted(points)][:-1] for key, points in rings.items()}


def least_round(ring):
    turns = [line[i:] + line[:i] for line in (ring, ring[::-1]) for i in range(len(line)) if line[i] == min(line)]
    return min((*t, t[0]) for t in turns)


def plain_arcs(rings):
    sides = defaultdict(set)
    for key, ring in rings.items():
        for i, p in enumerate(ring):
            sides[key[:2], p].add(frozenset([ring[i - 1], ring[(i + 1) % len(ring)]]))
    arcs = Counter()
    for key, ring in rings.items():
        cuts = [i for i, p in enumerate(ring) if len(sides[key[:2], p]) > 1]
        if not cuts:
            arcs[key[:2], least_round(ring)] += 1
        for a, b in zip(cuts, [*cuts[1:], cuts[0] + len(ring)] if cuts else [], strict=True):
            piece = tuple((ring + ring)[a:b + 1]) if b < 2 * len(ring) else (*ring[a:], *ring[:a], ring[a])
            arcs[key[:2], min(piece, piece[::-1])] += 1
    return arcs


def check_topology(spark, docs, path):
    shapes = Shapes(docs, reused=True)
    rings = rings_of(shapes)
    got = Counter()
    for r in run_topojson(shapes, path).collect():
        got[(r.doc_id, r.object_name), tuple(map(tuple, r.points))] += r.n_uses
    assert got == plain_arcs(rings)
    written = Shapes(spark.read.parquet(path), reused=True)
    again = rings_of(written)
    assert {k: least_round(v) for k, v in again.items()} == {k: least_round(v) for k, v in rings.items()}

    def described(shapes):
        return sorted((r.doc_id, r.object_name, r.feature_index, str(r.geometry_type), json.dumps(r.properties, sort_keys=True))
                      for r in shapes.features.collect())

    assert described(written) == described(shapes)
    return got


def test_shared_arcs_of_small_shapes(spark, tmp_path):
    squares = [[[0, 0], [1, 0], [2, 0], [2, 2], [0, 2], [0, 0]], [[2, 0], [4, 0], [4, 2], [2, 2], [2, 0]],
               [[3, 1], [3.5, 1], [3, 1.5], [3, 1]], [[3, 1.5], [3.5, 1], [3, 1], [3, 1.5]]]
    shapes = [{"type": "Polygon", "arcs": [[0]], "properties": {"NAME": "a \"b\"", "POP": 12}},
              {"type": "MultiPolygon", "arcs": [[[1], [2]]], "properties": {"NAME": None}},
              {"type": "Polygon", "arcs": [[3]]}, {"type": None, "properties": {"NAME": "none"}}]
    body = {"type": "Topology", "arcs": squares, "objects": {"a\"1": {"type": "GeometryCollection", "geometries": shapes}}}
    rows = [(1, "a", json.dumps(body)), (2, "b", json.dumps(body)[:90]), (3, "c", '{"type":"Topology","arcs":[],"objects":{}}')]
    path = str(tmp_path / "out")
    arcs = check_topology(spark, spark.createDataFrame(rows, "doc_id long, path string, body string"), path)
    assert sorted(arcs.values()) == [1, 1, 2, 2]
    bodies = {r.doc_id: json.loads(r.body) for r in spark.read.parquet(path).collect()}
    assert set(bodies) == {1, 3}
    assert bodies[1]["objects"]["a\"1"]["geometries"][0]["properties"] == {"NAME": "a \"b\"", "POP": 12}


def test_shared_arcs_of_the_tables(spark, data_root, tmp_path):
    check_topology(spark, Tables(spark, f"{data_root}/sf0.001").boundary_docs, str(tmp_path / "out"))
