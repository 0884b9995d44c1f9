"""Thinned boundaries, GeoJSON shapes and points in countries, against plain Python on the decoded rings."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from regionstats.operators.geometry import arc_points
from regionstats.plans import published_maps as maps
from regionstats.plans import state_map
from regionstats.plans.shapes import Shapes
from regionstats.sources.tables import GAZETTEER, Tables


def distance(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    dx, dy = bx - ax, by - ay
    square = dx * dx + dy * dy
    t = min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / square)) if square else 0.0
    return np.hypot(px - ax - t * dx, py - ay - t * dy)


def rings_of(vertices):
    rings = defaultdict(list)
    for r in vertices.orderBy("pos").collect():
        rings[r.doc_id, r.object_name, r.feature_index, r.polygon, r.ring].append((r.lon, r.lat))
    return rings


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("points", [[(0, 0)], [(0, 0), (0, 0)], [(0, 0), (1, 1), (0, 0)],
                                    [(0, 0), (1, 0.001), (2, 0)], [(0, 0), (1, 0.01), (2, 0), (3, 5), (4, 0)]])
def test_dropped_points_lie_near_the_kept_line(points):
    x, y = np.array(points, dtype=float).T
    kept = maps.kept_points(x, y, 0.002).tolist()
    assert kept[0] == 0 and kept[-1] == len(points) - 1
    for a, b in zip(kept[:-1], kept[1:], strict=True):
        assert all(distance(points[i], points[a], points[b]) <= 0.002 for i in range(a + 1, b))


def test_thinned_rings_are_a_subset_and_stay_closed(tables):
    shapes = Shapes(tables.boundary_docs, reused=True)
    whole = {tuple(r) for r in shapes.ring_vertices().collect()}
    thin_df = maps.simplified_boundaries(shapes)
    thin = {tuple(r) for r in thin_df.collect()}
    assert thin and thin <= whole and thin_df.columns == shapes.ring_vertices().columns
    before, after = rings_of(shapes.ring_vertices()), rings_of(thin_df)
    assert before.keys() == after.keys()
    assert all((v[0] == v[-1]) == (before[k][0] == before[k][-1]) for k, v in after.items())


def test_arcs_keep_both_ends(tables):
    shapes = Shapes(tables.boundary_docs)
    ends = {}
    for r in arc_points(shapes.valid).collect():
        ends.setdefault((r.doc_id, r.arc), []).append((r.lon, r.lat))
    for line in ends.values():
        kept = maps.kept_points(*np.array(line).T, 1000.0).tolist()
        assert kept == sorted({0, len(line) - 1})


def test_geojson_holds_every_shape_with_its_rings(spark, tables, tmp_path):
    shapes = Shapes(tables.boundary_docs, state_map.STATE_OBJECT, reused=True)
    banded = state_map.banded_regions_from_tables(spark, tables.tables_dir)
    path = str(tmp_path / "map")
    for _ in range(2):
        maps.write_state_geojson(shapes, banded, path)
    got = {(r.doc_id, r.feature_index): r for r in maps.read_state_geojson(spark, path).collect()}
    want = {(r.doc_id, r.feature_index): r for r in banded.collect()}
    assert got.keys() == want.keys()
    polygons = defaultdict(lambda: defaultdict(dict))
    for (doc, _, feature, polygon, ring), points in rings_of(shapes.ring_vertices()).items():
        polygons[doc, feature][polygon][ring] = [list(p) for p in points]
    for key, row in got.items():
        assert (row.state, row.crimes_per_10k_population, row.crime_band, row.band_colour) == (
            want[key].state, want[key].crimes_per_10k_population, want[key].crime_band, want[key].band_colour)
        rings = [[p[r] for r in sorted(p)] for _, p in sorted(polygons[key].items())] if key in polygons else None
        assert row.coordinates == rings
    for line in spark.read.text(path).collect():
        feature = json.loads(line.value)
        assert feature["type"] == "Feature" and set(feature) == {"type", "properties", "geometry"}
        assert len(feature["properties"]) == 6


def test_points_meet_the_countries_that_contain_them(spark, tables):
    shapes = Shapes(tables.boundary_docs, "adm0", reused=True)
    rings = rings_of(shapes.ring_vertices())
    first = next(iter(rings.values()))
    boxes = [(np.mean([p[0] for p in ring]), np.mean([p[1] for p in ring])) for ring in rings.values()]
    rows = [(f"c{i}", float(y), float(x), "Somewhere") for i, (x, y) in enumerate(boxes[:60])]
    # The names and places below are made up for the test.
    rows += [("edge", first[0][1], first[0][0], "Corner"), ("none", None, 1.0, "Nowhere"), ("far", 89.9, 179.9, "Ice")]
    got = defaultdict(set)
    for r in maps.countries_by_place(shapes, spark.createDataFrame(rows, GAZETTEER)).collect():
        got[r.country].add((r.doc_id, r.feature_index))

    def inside(x, y, lines):
        crossings = 0
        for line in lines:
            for (x1, y1), (x2, y2) in zip(line[:-1], line[1:], strict=True):
                if distance((x, y), (x1, y1), (x2, y2)) == 0:
                    return True
                crossings += (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
        return crossings % 2 == 1

    features = defaultdict(list)
    for (doc, _, feature, *_), points in rings.items():
        features[doc, feature].append(points)
    for country, lat, lon, _ in rows:
        want = set() if lat is None else {k for k, lines in features.items() if inside(lon, lat, lines)}
        assert got[country] == (want or {(None, None)}), country
