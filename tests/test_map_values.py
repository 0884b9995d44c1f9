"""Values of the map jobs against plain loops over the same tables."""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from types import SimpleNamespace

import pytest

from regionstats.plans import audits, state_map, world_map
from regionstats.plans.rates import regional_rates
from regionstats.plans.shapes import Shapes
from regionstats.sources.tables import Tables
from tests.compare import duck_rows


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def given(spark, tables_dir):
    """The inputs of the state map as plain Python values."""
    t = Tables(spark, tables_dir)
    shapes = Shapes(t.boundary_docs, state_map.STATE_OBJECT, reused=True)
    aliases = {r.alias: r.name for r in t.name_aliases.collect()}
    names = {(r.doc_id, r.feature_index): r.properties["NAME_1"] for r in shapes.features.collect()}
    rings = defaultdict(list)
    for r in shapes.ring_vertices().collect():
        rings[r.doc_id, r.feature_index, r.polygon, r.ring].append((r.pos, r.lon, r.lat))
    drawn = defaultdict(list)
    for key, points in rings.items():
        drawn[key[:2]].append([p[1:] for p in sorted(points)])
    return SimpleNamespace(
        t=t, shapes=shapes, aliases=aliases, names=names, rings=drawn,
        states={key: aliases.get(name, name) for key, name in names.items()},
        anchors=[tuple(r) for r in t.label_anchors.select("state", "longitude", "latitude").collect()],
        offence_states={r[0] for r in duck_rows("SELECT DISTINCT state FROM offence_counts WHERE state IS NOT NULL", tables_dir)},
        population_states={r[0] for r in duck_rows("SELECT DISTINCT state FROM population_counts WHERE state IS NOT NULL", tables_dir)})


def test_approximate_districts_are_near_the_exact_ones(spark, tables_dir):
    exact = dict(duck_rows("SELECT state, count(DISTINCT district) FILTER (district <> 'All') FROM offence_counts "
                           "WHERE state IS NOT NULL GROUP BY state", tables_dir))
    got = {r.state: r.n_districts for r in audits.distinct_districts_approx_from_tables(spark, tables_dir).collect()}
    assert got.keys() == exact.keys() and all(got[s] == 0 for s, n in exact.items() if n == 0)
    assert sum(abs(got[s] - n) <= math.ceil(n * 0.05) for s, n in exact.items()) >= 0.95 * len(exact)


def test_damaged_names_meet_every_name_they_may_stand_for(spark, tables_dir):
    t = Tables(spark, tables_dir)
    shapes = {r.properties["NAME"] for r in Shapes(t.boundary_docs, world_map.COUNTRY_OBJECT).features.collect()} - {None}
    wanted = {(r.country, r.name, shape) for r in t.gazetteer.collect() if "?" in (r.name or "") for shape in shapes
              if len(shape) == len(r.name) and all(ord(s) > 127 if g == "?" else g == s for g, s in zip(r.name, shape, strict=True))}
    got = [tuple(r) for r in world_map.accent_repair_candidates_from_tables(spark, tables_dir).collect()]
    assert wanted and sorted(got) == sorted(wanted)


def test_alias_coverage_lists_each_gap(spark, tables_dir, given):
    names, known = set(given.names.values()) - {None}, given.offence_states | given.population_states
    wanted = {("unresolved_shape", n) for n in names - given.aliases.keys() - known}
    wanted |= {("alias_unused", a) for a in given.aliases.keys() - names}
    wanted |= {("alias_target_unknown", a) for a, name in given.aliases.items() if name not in known}
    got = [tuple(r) for r in state_map.alias_coverage_from_tables(spark, tables_dir).collect()]
    assert {kind for kind, _ in got} == {"unresolved_shape", "alias_unused", "alias_target_unknown"} and sorted(got) == sorted(wanted)


def test_near_names_differ_in_case_spaces_and_dots(spark, tables_dir, given):
    def key(name):
        return re.sub(r"[\s.]", "", name.lower())

    states = given.offence_states - {"Veloria"} - set(given.states.values())
    wanted = {(given.names[k], state) for k, name in given.states.items() if name and name not in given.offence_states
              for state in states if key(state) == key(name)}
    got = [tuple(r) for r in state_map.name_near_matches_from_tables(spark, tables_dir).collect()]
    assert sorted(got) == sorted(wanted)


def test_density_is_people_by_area(spark, tables_dir, given):
    people = dict(duck_rows("""
        SELECT state, arg_max(struct_pack(p := population), row_no).p * 1000 FROM population_counts
        WHERE sex = 'both' AND age = 'overall' AND ethnicity = 'overall' AND regexp_full_match(date, '2016-[0-9]{2}-[0-9]{2}')
        GROUP BY state""", tables_dir))
    areas = {(r.doc_id, r.feature_index): r.area_km2 for r in given.shapes.areas().collect()}
    got = {(r.doc_id, r.feature_index): r for r in state_map.population_density_from_tables(spark, tables_dir).collect()}
    assert got.keys() == areas.keys() and any(r.density for r in got.values())
    for key, r in got.items():
        count = people.get(given.states[key])
        assert r.people == (None if count is None else pytest.approx(count)) and r.area_km2 == pytest.approx(areas[key])
        assert r.density == (None if count is None else pytest.approx(count / areas[key]))


def test_labels_stand_at_anchors_or_else_centroids(spark, tables_dir, given):
    anchors = {}
    for state, lon, lat in given.anchors:
        if None not in (lon, lat):
            anchors[state] = min(anchors.get(state, (lat, lon)), (lat, lon))
    centres = {(r.doc_id, r.feature_index): (r.centroid_lat, r.centroid_lon) for r in given.shapes.centroids().collect()}
    got = {(r.doc_id, r.feature_index): r for r in state_map.label_positions_with_fallback_from_tables(spark, tables_dir).collect()}
    assert got.keys() == centres.keys() and {r.source for r in got.values()} == {"anchor", "centroid"}
    for key, r in got.items():
        at = anchors.get(given.states[key])
        assert r.source == ("anchor" if at else "centroid") and (r.lat, r.lon) == pytest.approx(at or centres[key])
        up = [math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) for lat in (r.lat, 4.0)]
        assert (r.x, r.y) == pytest.approx((390 + 2200 * math.radians(r.lon - 109.5), 300 - 2200 * (up[0] - up[1])))


def test_anchors_inside_their_shapes(spark, tables_dir, given):
    def inside(rings, x, y):
        edges = itertools.chain.from_iterable(zip(ring, ring[1:], strict=False) for ring in rings)
        return sum((a[1] > y) != (b[1] > y) and x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) for a, b in edges) % 2 == 1

    wanted = [(state, lat, lon, *key, None if None in (lat, lon) else inside(given.rings[key], lon, lat))
              for state, lon, lat in given.anchors for key, name in given.states.items() if name == state]
    got = [tuple(r) for r in state_map.anchor_inside_feature_from_tables(spark, tables_dir).collect()]
    assert {row[-1] for row in got} == {True, False, None} and sorted(got, key=str) == sorted(wanted, key=str)


def test_rates_against_the_mean_of_neighbours(spark, tables_dir, given):
    rates = {r.state: r.crimes_per_10k_population for r in regional_rates(given.t.offence_counts, given.t.population_counts).collect()}
    around = defaultdict(list)
    for r in given.shapes.adjacency().collect():
        for a, b in ((r.feature_a, r.feature_b), (r.feature_b, r.feature_a)):
            rate = rates.get(given.states[r.doc_id, b])
            if rate is not None:
                around[r.doc_id, a].append(rate)
    wanted = {key for key in around if rates.get(given.states[key]) is not None}
    got = {(r.doc_id, r.feature_index): r for r in state_map.neighbour_rate_outliers_from_tables(spark, tables_dir).collect()}
    assert got.keys() == wanted and {r.outlier for r in got.values()} >= {True, False}
    for key, r in got.items():
        mean = sum(around[key]) / len(around[key])
        assert (r.rate, r.n_neighbours, r.neighbour_mean) == (rates[given.states[key]], len(around[key]), pytest.approx(mean))
        assert mean == 0 or (r.ratio == pytest.approx(r.rate / mean) and r.outlier == (r.ratio > 2 or r.ratio < 0.5))
