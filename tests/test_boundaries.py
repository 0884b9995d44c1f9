"""Boundary documents: parsing, arc decoding, rings and per-shape measures."""

from __future__ import annotations

import json
import math

import pytest

from regionstats.operators import geometry as geo
from regionstats.plans.shapes import Shapes, boundary_integrity
from regionstats.sources import boundaries as bnd

# An invented topology: two neighbours share a border; one has a hole filled
# by an enclave, the other an island.
TOPOLOGY = {
    "type": "Topology",
    "transform": {"scale": [0.5, 0.5], "translate": [100, 0]},
    "arcs": [[[4, 4], [0, -4]],
             [[4, 0], [-4, 0], [0, 4], [4, 0]],
             [[4, 4], [4, 0], [0, -4], [-4, 0]],
             [[1, 1], [0, 1], [1, 0], [0, -1], [-1, 0]],
             [[10, 0], [0, 1], [1, 0], [0, -1], [-1, 0]],
             [[50, 50], [1, 1]]],
    "objects": {"zones": {"type": "GeometryCollection", "geometries": [
        {"type": "Polygon", "arcs": [[0, 1], [-4]], "properties": {"NAME": "West", "POP": 12}},
        {"type": "MultiPolygon", "arcs": [[[-1, 2]], [[4]]], "properties": {"NAME": "East"}},
        {"type": "Polygon", "arcs": [[3]], "properties": {"NAME": "Enclave"}},
        {"type": None, "properties": {"NAME": "NA"}},
        {"type": "Point", "coordinates": [1, 2], "properties": {"NAME": "Dot"}}]}},
}

# The same shapes without a transform: absolute coordinates.
ABSOLUTE = {
    "type": "Topology",
    "arcs": [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]],
    "objects": {"adm1": {"type": "GeometryCollection", "geometries": [
        {"type": "Polygon", "arcs": [[0]], "properties": {"NAME_1": "Square"}}]}},
}

EXPECTED_RINGS = {
    (0, 0, 0): [(102, 2), (102, 0), (100, 0), (100, 2), (102, 2)],
    (0, 0, 1): [(100.5, 0.5), (101, 0.5), (101, 1), (100.5, 1), (100.5, 0.5)],
    (1, 0, 0): [(102, 0), (102, 2), (104, 2), (104, 0), (102, 0)],
    (1, 1, 0): [(105, 0), (105, 0.5), (105.5, 0.5), (105.5, 0), (105, 0)],
    (2, 0, 0): [(100.5, 0.5), (100.5, 1), (101, 1), (101, 0.5), (100.5, 0.5)],
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "zones/a.topojson", json.dumps(TOPOLOGY)),
            (2, "adm1/b.topojson", json.dumps(ABSOLUTE)),
            (3, "adm1/broken.topojson", json.dumps(ABSOLUTE)[:40])]
    return spark.createDataFrame(rows, "doc_id long, path string, body string")


def test_features_and_quarantine(spark, docs):
    feats = bnd.boundary_features(docs).orderBy("doc_id", "feature_index").collect()
    assert [(f.doc_id, f.feature_index, f.geometry_type) for f in feats] == [
        (1, 0, "Polygon"), (1, 1, "MultiPolygon"), (1, 2, "Polygon"), (1, 3, None),
        (2, 0, "Polygon")]
    assert feats[0].properties["POP"] == "12" and feats[3].arcs is None
    assert feats[0].arcs == [[[0, 1], [-4]]]
    q = bnd.quarantined_documents(docs).collect()
    assert [(r.doc_id, r.path) for r in q] == [(3, "adm1/broken.topojson")]
    other = bnd.quarantined_features(bnd.valid_documents(docs)).collect()
    assert [(r.feature_index, r.geometry_type) for r in other] == [(4, "Point")]


def test_ring_vertices_match_hand_decoding(spark, docs):
    v = Shapes(docs, "zones").ring_vertices().collect()
    rings = {}
    for r in sorted(v, key=lambda r: (r.feature_index, r.polygon, r.ring, r.pos)):
        rings.setdefault((r.feature_index, r.polygon, r.ring), []).append((r.lon, r.lat))
    assert rings == EXPECTED_RINGS


def test_absolute_document_is_copied(spark, docs):
    v = Shapes(docs, "adm1").ring_vertices().orderBy("pos").collect()
    assert [(r.lon, r.lat) for r in v] == [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]


def test_arc_points_keep_unused_arcs(spark, docs):
    pts = Shapes(docs).arc_points().filter("doc_id = 1 AND arc = 5").orderBy("pos").collect()
    assert [(p.lon, p.lat) for p in pts] == [(125.0, 25.0), (125.5, 25.5)]


def _ring_area(coords):
    r = 6371.0088
    s = 0.0
    for (l1, p1), (l2, p2) in zip(coords, coords[1:]):
        s += (math.radians(l2) - math.radians(l1)) * (math.sin(math.radians(p1))
                                                       + math.sin(math.radians(p2)))
    return r * r / 2 * abs(s)


def test_areas_centroids_bboxes(spark, docs):
    sh = Shapes(docs, "zones")
    areas = {r.feature_index: r for r in sh.areas().collect()}
    want_west = _ring_area(EXPECTED_RINGS[(0, 0, 0)]) - _ring_area(EXPECTED_RINGS[(0, 0, 1)])
    assert areas[0].area_km2 == pytest.approx(want_west, rel=1e-9)
    assert (areas[0].n_polygons, areas[0].n_holes) == (1, 1)
    assert (areas[1].n_polygons, areas[1].n_holes) == (2, 0)
    cent = {r.feature_index: (r.centroid_lon, r.centroid_lat) for r in sh.centroids().collect()}
    assert cent[2] == pytest.approx((100.75, 0.75))
    # square of area 4 centred (101, 1) minus a hole of area 0.25 centred (100.75, 0.75)
    assert cent[0] == pytest.approx(((4 * 101 - 0.25 * 100.75) / 3.75,
                                     (4 * 1 - 0.25 * 0.75) / 3.75))
    bb = {r.feature_index: tuple(r)[3:] for r in sh.bboxes().collect()}
    assert bb[1] == (102.0, 0.0, 105.5, 2.0)


def test_adjacency_and_integrity(spark, docs):
    adj = {(r.feature_a, r.feature_b): r.shared_arcs for r in Shapes(docs).adjacency().collect()}
    assert adj == {(0, 1): 1, (0, 2): 1}
    rep = {r.doc_id: r for r in boundary_integrity(docs).collect()}
    assert rep[3].valid_json is False and rep[3].n_features is None
    r1 = rep[1]
    assert (r1.valid_json, r1.has_transform, r1.n_features, r1.n_null_geometries, r1.n_arcs,
            r1.n_bad_refs, r1.n_unused_arcs, r1.n_open_rings) == (True, True, 5, 1, 6, 0, 1, 0)
    assert rep[2].has_transform is False


def test_point_in_features(spark, docs):
    segs = Shapes(docs, "zones").ring_segments()
    pts = spark.createDataFrame(
        [(1, 1, "zones", 0, 100.2, 1.5), (2, 1, "zones", 0, 100.75, 0.75),
         (3, 1, "zones", 0, 102.0, 1.0), (4, 1, "zones", 0, 99.0, 1.0),
         (5, 1, "zones", 0, None, 1.0)],
        "pid long, doc_id long, object_name string, feature_index int, longitude double, "
        "latitude double")
    got = {r.pid: r.inside for r in geo.point_in_features(pts, segs, "pid").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: None}


def test_real_documents_decode_like_plain_json(spark, data_root):
    """Brute-force check of arc decoding against Python's json on real documents."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/boundary_docs.parquet")
    want = {}
    for row in docs.collect():
        try:
            topo = json.loads(row.body)
        except ValueError:
            continue
        t = topo.get("transform")
        for a, arc in enumerate(topo["arcs"]):
            x = y = 0
            for p, pt in enumerate(arc):
                if t:
                    x += pt[0]
                    y += pt[1]
                    want[(row.doc_id, a, p)] = (x * t["scale"][0] + t["translate"][0],
                                                y * t["scale"][1] + t["translate"][1])
                else:
                    want[(row.doc_id, a, p)] = (pt[0], pt[1])
    got = {(r.doc_id, r.arc, r.pos): (r.lon, r.lat) for r in Shapes(docs).arc_points().collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_json_check_is_exact(spark):
    """One JSON value of any type passes, anything before or after it does not."""
    good = ["{}", ' {"a":1} \n', "[1]", '"x"', "null", '{"arcs":"none","objects":3}', '"]}"', '{"a":{"b":[1,{}]}}']
    # deliberately broken texts, made up for this test
    bad = [None, "", " ", "{", "{'a':1}", '{"a":NaN}', '{"a":1} x', "{} {}", "{}] x", "{}} x", "{},{}", "1],[2",
           '{},"value":1', "[1,]", "01", "-Infinity", '"a\nb"', "tru"]
    docs = spark.createDataFrame([(i, "p", t) for i, t in enumerate(good + bad)], "doc_id long, path string, body string")
    got = {r.doc_id for r in bnd.parse_documents(docs).filter("valid_json").collect()}
    assert got == set(range(len(good)))
