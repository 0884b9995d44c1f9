"""Map jobs against plain Python over the same tables (brute force)."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from regionstats.plans import population, rates, shapes, state_map, world_map


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _docs(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/boundary_docs.parquet")
    out = {}
    for r in df.itertuples():
        try:
            out[r.doc_id] = json.loads(r.body)
        except ValueError:
            pass
    return out


def _geoms(docs, obj):
    for doc_id, topo in docs.items():
        for name, o in topo["objects"].items():
            if name != obj:
                continue
            for i, g in enumerate(o["geometries"]):
                yield doc_id, i, g


def test_name_resolution_and_bands(spark, tables_dir):
    docs = _docs(tables_dir)
    aliases = dict(pd.read_parquet(f"{tables_dir}/name_aliases.parquet")[["alias", "name"]]
                   .itertuples(index=False))
    rate = {r.state: r for r in rates.regional_rates_from_tables(spark, tables_dir).collect()}
    states = set(pd.read_parquet(f"{tables_dir}/offence_counts.parquet")["state"].dropna())
    want_res, want_band = {}, {}
    for doc_id, i, g in _geoms(docs, "adm1"):
        n1 = (g.get("properties") or {}).get("NAME_1")
        st = aliases.get(n1, n1)
        want_res[(doc_id, i)] = (n1, st, "alias" if n1 in aliases else "as_is", st in states)
        rr = rate.get(st)
        r = rr.crimes_per_10k_population if rr else None
        band = (None if r is None else "Low (<25)" if r < 25 else "Moderate (25-40)" if r < 40
                else "High (>40)" if r < 80 else "Very High (>80)")
        want_band[(doc_id, i)] = (st, r, band, None if r is None else f"{r:.2f}")
    got = {(r.doc_id, r.feature_index): (r.name_1, r.state, r.resolved_by, r.has_facts)
           for r in state_map.name_resolution_from_tables(spark, tables_dir).collect()}
    assert got == want_res
    got_b = {(r.doc_id, r.feature_index): (r.state, r.crimes_per_10k_population, r.crime_band,
                                           r.rate_text)
             for r in state_map.banded_regions_from_tables(spark, tables_dir).collect()}
    assert got_b == want_band
    counts = state_map.band_counts_from_tables(spark, tables_dir).orderBy("band_order").collect()
    assert len(counts) == 5 and sum(c.n_shapes for c in counts) == len(want_band)


def test_adjacency_and_clusters(spark, tables_dir):
    docs = _docs(tables_dir)
    arcs_of = {}
    for doc_id, i, g in _geoms(docs, "adm1"):
        refs = set()

        def walk(x):
            if isinstance(x, int):
                refs.add(x if x >= 0 else ~x)
            elif isinstance(x, list):
                for y in x:
                    walk(y)
        walk(g.get("arcs"))
        arcs_of[(doc_id, i)] = refs
    want = {}
    keys = sorted(arcs_of)
    for a in keys:
        for b in keys:
            if a[0] == b[0] and a[1] < b[1] and arcs_of[a] & arcs_of[b]:
                want[(a[0], a[1], b[1])] = len(arcs_of[a] & arcs_of[b])
    got = {(r.doc_id, r.feature_a, r.feature_b): r.shared_arcs
           for r in shapes.region_adjacency_from_tables(spark, tables_dir).collect()
           if r.object_name == "adm1"}
    assert got == want

    banded = state_map.banded_regions_from_tables(spark, tables_dir).collect()
    nodes = {(r.doc_id, r.feature_index) for r in banded if r.crimes_per_10k_population is None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (d, a, b) in want:
        if (d, a) in nodes and (d, b) in nodes:
            ra, rb = find((d, a)), find((d, b))
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want_c = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got_c = {(r.doc_id, r.feature_index): ((r.cluster_doc_id, r.cluster_index), r.cluster_size)
             for r in state_map.no_data_clusters_from_tables(spark, tables_dir).collect()}
    assert got_c == want_c


def test_population_gap_fill(spark, tables_dir):
    cur = pd.DataFrame([r.asDict() for r in
                        population.current_population(
                            spark.read.parquet(f"{tables_dir}/population_counts.parquet"))
                        .collect()])
    tot = cur[(cur.sex == "both") & (cur.age == "overall") & (cur.ethnicity == "overall")].copy()
    tot["year"] = tot.period_date.map(lambda d: d.year)
    tot = tot.sort_values("period_date").groupby(["state", "year"]).tail(1)
    known = tot[tot.population.notna() & (tot.population != 0)]
    want = {}
    for st, grp in known.groupby("state"):
        vals = dict(zip(grp.year, grp.population))
        for y in range(2012, 2024):
            if y in vals:
                want[(st, y)] = (vals[y] * 1000, False)
                continue
            lo = [k for k in vals if k < y]
            hi = [k for k in vals if k > y]
            if lo and hi:
                a, b = max(lo), min(hi)
                want[(st, y)] = ((vals[a] + (vals[b] - vals[a]) * (y - a) / (b - a)) * 1000, True)
            else:
                want[(st, y)] = (None, False)
    got = {(r.state, r.year): (r.people, r.filled)
           for r in population.population_gap_fill_from_tables(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (p, f) in want.items():
        assert got[k][1] == f
        assert (got[k][0] is None) == (p is None)
        if p is not None:
            assert got[k][0] == pytest.approx(p, rel=1e-12)


def test_world_jobs(spark, tables_dir):
    docs = _docs(tables_dir)
    names = {(d, i): (g.get("properties") or {}).get("NAME") for d, i, g in _geoms(docs, "adm0")}
    rep = pd.read_parquet(f"{tables_dir}/case_reports.parquet")
    day = rep[rep.report_date.astype(str) == "2020-10-10"].sort_values("received_at")
    snap = day.groupby("country").tail(1).set_index("country")
    thr = {(r.doc_id, r.feature_index): r for r in
           world_map.threshold_regions_from_tables(spark, tables_dir).collect()}
    assert set(thr) == set(names)
    for k, n in names.items():
        active = int(snap.loc[n, "active"]) if n in snap.index else None
        assert thr[k].active == active
        if active is None:
            assert thr[k].class_index is None and thr[k].note == f"Data is not available in {n}"
        else:
            assert thr[k].class_index == sum(active >= c for c in (10000, 100000, 500000))
    verts = world_map.world_boundary_vertices_from_tables(spark, tables_dir).collect()
    assert verts and all(-1e-9 <= v.x <= 800 + 1e-9 and -1e-9 <= v.y <= 400 + 1e-9
                         for v in verts)


def test_extents_from_points_equal_extents_of_rings(spark, tables_dir):
    from pyspark.sql import functions as F
    from regionstats.operators.geometry import feature_bboxes
    sh = shapes.Shapes(spark.read.parquet(f"{tables_dir}/boundary_docs.parquet"))
    a = {tuple(r) for r in sh.bboxes().collect()}
    b = {tuple(r) for r in feature_bboxes(sh.ring_vertices()).collect()}
    assert a == b
    pts = sh.feature_points().agg(F.count(F.lit(1))).first()[0]
    assert pts == sh.ring_vertices().count()


def test_every_ring_closes(spark, tables_dir):
    from pyspark.sql import functions as F
    from regionstats.operators.geometry import RING_KEY
    v = shapes.Shapes(spark.read.parquet(f"{tables_dir}/boundary_docs.parquet")).ring_vertices()
    ends = v.groupBy(*RING_KEY).agg(
        F.min_by(F.struct("lon", "lat"), "pos").alias("first"),
        F.max_by(F.struct("lon", "lat"), "pos").alias("last"),
        F.count(F.lit(1)).alias("n"), F.max("pos").alias("top"))
    bad = ends.filter((F.col("first") != F.col("last")) | (F.col("n") != F.col("top") + 1))
    assert ends.count() > 0 and bad.count() == 0


def test_layer_tables_hold_every_layer(spark, tables_dir):
    from pyspark.sql import functions as F
    counts = {r.layer: r.n for r in state_map.state_map_layers_from_tables(spark, tables_dir)
              .groupBy("layer").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {
        "shapes": state_map.banded_regions_from_tables(spark, tables_dir).count(),
        "rings": state_map.state_boundary_vertices_from_tables(spark, tables_dir).count(),
        "labels": state_map.state_label_points_from_tables(spark, tables_dir).count(),
        "legend": 5}
    world = world_map.world_map_layers_from_tables(spark, tables_dir)
    per = {r.layer: r.n for r in world.groupBy("layer").agg(F.count(F.lit(1)).alias("n"))
           .collect()}
    pc = world_map.per_capita_regions_from_tables(spark, tables_dir)
    assert per.get("no_data", 0) == pc.filter("note IS NOT NULL").count()
    assert per.get("classes", 0) == pc.filter("class_index IS NOT NULL").count()
    assert per["rings"] == world_map.world_boundary_vertices_from_tables(spark, tables_dir).count()
    placed = world.filter("layer IN ('rings', 'labels')").select("x", "y").collect()
    assert all(r.x is not None and r.y is not None for r in placed)


def _known(value):
    return None if value is None or pd.isna(value) else value


def test_states_without_rates_or_labels(spark, tables_dir):
    aliases = dict(pd.read_parquet(f"{tables_dir}/name_aliases.parquet")[["alias", "name"]].itertuples(index=False))
    names = [(g.get("properties") or {}).get("NAME_1") for _, _, g in _geoms(_docs(tables_dir), "adm1")]
    shapes_states = {aliases.get(n, n) for n in names} - {None}
    rate = {r.state: r.crimes_per_10k_population for r in rates.regional_rates_from_tables(spark, tables_dir).collect()}
    got = [tuple(r) for r in state_map.missing_regions_from_tables(spark, tables_dir).collect()]
    assert sorted(got) == sorted([("no_data", s) for s in shapes_states if rate.get(s) is None]
                                 + [("no_shape", s) for s in rate if s not in shapes_states])

    labels = pd.read_parquet(f"{tables_dir}/label_anchors.parquet")
    usable = set(labels.dropna(subset=["latitude", "longitude"]).state)
    got = [tuple(r) for r in state_map.label_gaps_from_tables(spark, tables_dir).filter("name IS NOT NULL").collect()]
    assert sorted(got) == sorted([("shape_without_label", s) for s in shapes_states - usable]
                                 + [("label_without_shape", s) for s in set(labels.state.dropna()) - shapes_states])


def test_country_figures_and_labels(spark, tables_dir):
    names = {(d, i): (g.get("properties") or {}).get("NAME") for d, i, g in _geoms(_docs(tables_dir), "adm0")}
    rep = pd.read_parquet(f"{tables_dir}/case_reports.parquet")
    day = rep[rep.report_date.astype(str) == "2020-10-10"].sort_values("received_at")
    snap = {r.country: r for r in day.groupby("country").tail(1).itertuples()}
    active = {n: _known(snap[n].active) if n in snap else None for n in names.values()}

    got = {(r.doc_id, r.feature_index): r for r in world_map.log_scaled_regions_from_tables(spark, tables_dir).collect()}
    assert got.keys() == names.keys()
    logs = {n: math.log(a + 0.1) for n, a in active.items() if a is not None and a + 0.1 > 0}
    lo, hi = min(logs.values()), max(logs.values())
    for k, n in names.items():
        want = (logs[n] - lo) / (hi - lo) if n in logs and hi > lo else None
        assert (got[k].name, got[k].active, got[k].log_position) == (n, active[n], pytest.approx(want, abs=1e-12))

    got = [tuple(r) for r in world_map.world_missing_regions_from_tables(spark, tables_dir).collect()]
    assert sorted(got) == sorted([("no_data", n) for n in active if n is not None and active[n] is None]
                                 + [("no_shape", c) for c in snap if c not in active])

    places = {}
    for p in pd.read_parquet(f"{tables_dir}/gazetteer.parquet").itertuples():
        if _known(p.name) and _known(p.country) and (p.name not in places or p.country < places[p.name][0]):
            places[p.name] = (p.country, _known(p.latitude), _known(p.longitude))
    rated = {(r.doc_id, r.feature_index): r for r in world_map.per_capita_regions_from_tables(spark, tables_dir).collect()}
    labelled = {(r.doc_id, r.feature_index): r for r in world_map.labelled_regions_from_tables(spark, tables_dir).collect()}
    assert rated.keys() == labelled.keys() == names.keys()
    for k, n in names.items():
        confirmed, people = (_known(snap[n].confirmed), _known(snap[n].population)) if n in snap else (None, None)
        want = confirmed / people * 10000 if confirmed is not None and people else None
        index = None if want is None else sum(want >= c for c in (1, 10, 100))
        for r in (rated[k], labelled[k]):
            assert (r.rate, r.class_index) == (pytest.approx(want), index)
            assert r.note == (f"Data is not available in {n}" if want is None and n is not None else None)
        assert (labelled[k].latitude, labelled[k].longitude) == places.get(n, (None, None, None))[1:]
        assert labelled[k].label_visible == int((n or "").startswith("Republic of "))


def _equal_earth(lon, lat):
    a1, a2, a3, a4 = 1.340264, -0.081106, 0.000893, 0.003796
    t = math.asin(math.sqrt(3) / 2 * math.sin(math.radians(lat)))
    u = 2 * math.sqrt(3) * math.radians(lon) * math.cos(t) / (3 * (9 * a4 * t**8 + 7 * a3 * t**6 + 3 * a2 * t**2 + a1))
    return u, t * (a4 * t**8 + a3 * t**6 + a2 * t**2 + a1)


def test_place_labels_share_the_projection_of_shapes(spark, tables_dir):
    """Two far vertices give the scale and offset of the map; every place must follow them."""
    points = [(*_equal_earth(v.lon, v.lat), v.x, v.y)
              for v in world_map.world_boundary_vertices_from_tables(spark, tables_dir).collect()]
    fit = []
    for axis in (0, 1):
        a, b = min(points, key=lambda p: p[axis]), max(points, key=lambda p: p[axis])
        scale = (b[axis + 2] - a[axis + 2]) / (b[axis] - a[axis])
        fit.append((scale, a[axis + 2] - scale * a[axis]))
    got = world_map.country_label_points_from_tables(spark, tables_dir).collect()
    assert len(got) == len(pd.read_parquet(f"{tables_dir}/gazetteer.parquet"))
    for r in got:
        if r.latitude is None or r.longitude is None:
            assert r.x is None and r.y is None
        else:
            want = [k * p + c for (k, c), p in zip(fit, _equal_earth(r.longitude, r.latitude), strict=True)]
            assert [r.x, r.y] == pytest.approx(want, abs=1e-6)
