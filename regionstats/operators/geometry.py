"""Geometry over boundary tables: arcs, rings, segments and per-shape measures.

Shapes reference shared arcs by index; index ``i < 0`` means arc ``-i-1``
reversed. Arc points are decoded once per document and joined to the arc
references of the shapes on ``(doc_id, arc)``, so the work spreads over
documents and arcs rather than whole shapes.

Measures that are sums over a ring's edges (area, centroid, crossings) are
computed from the arcs' own segments, oriented by the reference, which needs
no ordering of the ring's vertices. Only ``ring_vertices`` assembles ordered
positions: each reference's offset in its ring is a running sum over the
small reference table, not over the vertices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionstats.sources.boundaries import geometry_arcs

RING_KEY = ("doc_id", "object_name", "feature_index", "polygon", "ring")
FEATURE_KEY = ("doc_id", "object_name", "feature_index")
EARTH_RADIUS_KM = 6371.0088


def arc_points(valid_docs: DataFrame, with_next: bool = False) -> DataFrame:
    """Every point of every arc: ``(doc_id, arc, pos, lon, lat)``.

    With a transform the integer deltas are summed first and scaled after;
    without one the points are absolute. ``with_next`` adds the following
    point of the same arc (``next_lon, next_lat``), null at the arc's end.
    """
    arcs = valid_docs.select("doc_id", "scale", "translate",
                             F.posexplode("arcs").alias("arc", "pts"))
    pts = arcs.select("doc_id", "scale", "translate", F.col("arc").cast("int"),
                      F.posexplode("pts").alias("pos", "p"))
    w = (Window.partitionBy("doc_id", "arc").orderBy("pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    has_t = F.col("scale").isNotNull() & F.col("translate").isNotNull()
    sx = F.sum(F.col("p")[0].cast("long")).over(w)
    sy = F.sum(F.col("p")[1].cast("long")).over(w)
    lon = F.when(has_t, sx * F.col("scale")[0] + F.col("translate")[0]).otherwise(F.col("p")[0])
    lat = F.when(has_t, sy * F.col("scale")[1] + F.col("translate")[1]).otherwise(F.col("p")[1])
    out = pts.select("doc_id", "arc", F.col("pos").cast("int"), lon.alias("lon"),
                     lat.alias("lat"))
    if with_next:
        wn = Window.partitionBy("doc_id", "arc").orderBy("pos")
        out = out.select("*", F.lead("lon").over(wn).alias("next_lon"),
                         F.lead("lat").over(wn).alias("next_lat"))
    return out


def _decoded(arcs: pa.Array, scale: pa.Array, translate: pa.Array) -> pa.Array:
    """The ``[lon, lat]`` points of every arc of each document."""
    kind = pa.list_(pa.list_(pa.list_(pa.float64())))
    out = [pa.array([], kind)]
    for i in range(len(arcs)):
        if not arcs[i].is_valid:
            out.append(pa.nulls(1, kind))
            continue
        lines = arcs.slice(i, 1).flatten()
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(lines.value_lengths(), 0).to_numpy()))).astype(np.int32)
        points = lines.flatten()
        if points.null_count:
            points = pa.array([point or [None, None] for point in points.to_pylist()], points.type)
        at = pc.list_slice(points, 0, 2, return_fixed_size_list=True).flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        if scale[i].is_valid and translate[i].is_valid:
            total = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(np.nan_to_num(at).astype(np.int64), axis=0)))
            at = total[1:] - np.repeat(total[ends[:-1]], np.diff(ends), axis=0)
            at = at * np.array(scale[i].as_py()[:2], float) + np.array(translate[i].as_py()[:2], float)
        places = pa.ListArray.from_arrays(np.arange(0, at.size + 1, 2, dtype=np.int32), pa.array(at.ravel(), from_pandas=True))
        out.append(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), pa.ListArray.from_arrays(ends, places)))
    return pa.concat_arrays([part.cast(kind) for part in out])


def feature_polygons(valid_docs: DataFrame, object_name: str | None = None) -> DataFrame:
    """``(feature key, polygons)``: the positions ``[lon, lat]`` of every ring of every polygon, in order.

    The same points as ``ring_vertices``, for every shape that has any. A document holds all arcs of its shapes, so
    these are put together row by row, without a shuffle.
    """
    def ring(refs: Column) -> Column:
        def part(ref: Column, k: Column) -> Column:
            points = F.get("points", F.when(ref < 0, -ref - 1).otherwise(ref).cast("int"))
            points = F.when(ref < 0, F.reverse(points)).otherwise(points)
            return F.when(k == 0, points).otherwise(F.slice(points, 2, F.greatest(F.size(points), F.lit(1))))
        return F.flatten(F.filter(F.transform(refs, part), lambda points: points.isNotNull()))

    def filled(items: Column, change) -> Column:
        return F.filter(F.transform(items, change), lambda item: F.size(item) > 0)

    def shape(geometry: Column) -> Column:
        return filled(geometry_arcs(geometry["type"], geometry["arcs"]), lambda rings: filled(rings, ring))

    points = F.arrow_udf(_decoded, "array<array<array<double>>>")("arcs", "scale", "translate")
    objects = valid_docs.select("doc_id", points.alias("points"), "objects").select(
        "doc_id", "points", F.explode("objects").alias("object_name", "object"))
    if object_name is not None:
        objects = objects.filter(F.col("object_name") == object_name)
    return objects.select("doc_id", "object_name", F.posexplode(F.transform("object.geometries", shape)).alias(
        "feature_index", "polygons")).filter(F.size("polygons") > 0)


def arc_lengths(valid_docs: DataFrame) -> DataFrame:
    """``(doc_id, arc, n_points)`` straight from the documents."""
    return valid_docs.select("doc_id", F.posexplode("arcs").alias("arc", "pts")).select(
        "doc_id", F.col("arc").cast("int"), F.size("pts").alias("n_points"))


def arc_refs(features: DataFrame) -> DataFrame:
    """One row per arc reference of every ring.

    Columns: ring key, ``k`` (position in the ring), ``ref``, ``arc`` (the
    arc index) and ``reversed``.
    """
    f = features.filter(F.col("arcs").isNotNull())
    polys = f.select(*FEATURE_KEY, F.posexplode("arcs").alias("polygon", "rings"))
    rings = polys.select(*FEATURE_KEY, F.col("polygon").cast("int"),
                         F.posexplode("rings").alias("ring", "refs"))
    refs = rings.select(*FEATURE_KEY, "polygon", F.col("ring").cast("int"),
                        F.posexplode("refs").alias("k", "ref"))
    return refs.select(*RING_KEY, F.col("k").cast("int"), "ref",
                       F.when(F.col("ref") < 0, -F.col("ref") - 1).otherwise(F.col("ref"))
                       .cast("int").alias("arc"),
                       (F.col("ref") < 0).alias("reversed"))


def ring_vertices(features: DataFrame, valid_docs: DataFrame,
                  points: DataFrame | None = None) -> DataFrame:
    """Ordered ring vertices: ring key, ``pos``, ``lon``, ``lat``.

    Arcs are concatenated in ring order, reversed where the reference says
    so, each arc after the first without its first point; the first and last
    vertex of a closed ring are equal. Null geometries and unused arcs give
    no rows.
    """
    refs = arc_refs(features).join(arc_lengths(valid_docs), ["doc_id", "arc"], "left")
    w = Window.partitionBy(*RING_KEY).orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    refs = refs.withColumn(
        "offset", F.coalesce(F.sum(F.greatest(F.col("n_points") - 1, F.lit(0))).over(w),
                             F.lit(0)))
    pts = points if points is not None else arc_points(valid_docs)
    j = refs.join(pts, ["doc_id", "arc"], "inner")
    t = F.when(F.col("reversed"), F.col("n_points") - 1 - F.col("pos")).otherwise(F.col("pos"))
    j = j.withColumn("t", t).filter((F.col("k") == 0) | (F.col("t") >= 1))
    return j.select(*RING_KEY, (F.col("offset") + F.col("t")).cast("int").alias("pos"),
                    "lon", "lat")


def feature_points(features: DataFrame, valid_docs: DataFrame,
                   points: DataFrame | None = None) -> DataFrame:
    """The ring vertices of every feature without their order: key, ``lon``, ``lat``.

    The same points as ``ring_vertices`` (each arc after the first in a ring
    without its first point) but with no running offsets, which is enough for
    extents and cheaper.
    """
    refs = arc_refs(features).join(arc_lengths(valid_docs), ["doc_id", "arc"], "left")
    pts = points if points is not None else arc_points(valid_docs)
    j = refs.join(pts, ["doc_id", "arc"])
    t = F.when(F.col("reversed"), F.col("n_points") - 1 - F.col("pos")).otherwise(F.col("pos"))
    return j.filter((F.col("k") == 0) | (t >= 1)).select(*RING_KEY, "lon", "lat")


def ring_segments(features: DataFrame, valid_docs: DataFrame,
                  points: DataFrame | None = None) -> DataFrame:
    """Directed edges of every ring: ring key, ``x1, y1, x2, y2`` (lon, lat).

    Built from the arcs' own consecutive points, swapped for reversed
    references, so their union is exactly the ring's edge list.
    """
    pts = points if points is not None else arc_points(valid_docs, with_next=True)
    seg = pts.filter(F.col("next_lon").isNotNull())
    j = arc_refs(features).join(seg, ["doc_id", "arc"], "inner")
    rev = F.col("reversed")
    return j.select(*RING_KEY,
                    F.when(rev, F.col("next_lon")).otherwise(F.col("lon")).alias("x1"),
                    F.when(rev, F.col("next_lat")).otherwise(F.col("lat")).alias("y1"),
                    F.when(rev, F.col("lon")).otherwise(F.col("next_lon")).alias("x2"),
                    F.when(rev, F.col("lat")).otherwise(F.col("next_lat")).alias("y2"))


def ring_measures(segments: DataFrame) -> DataFrame:
    """Per ring: spherical area in km², planar signed area and centroid sums."""
    l1, l2 = F.radians("x1"), F.radians("x2")
    p1, p2 = F.radians("y1"), F.radians("y2")
    sphere = (l2 - l1) * (F.sin(p1) + F.sin(p2))
    c = F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")
    g = segments.groupBy(*RING_KEY).agg(
        F.sum(sphere).alias("_sphere"),
        F.sum(c).alias("_c"),
        F.sum((F.col("x1") + F.col("x2")) * c).alias("_cx"),
        F.sum((F.col("y1") + F.col("y2")) * c).alias("_cy"))
    a = F.col("_c") / 2
    return g.select(
        *RING_KEY,
        (F.lit(EARTH_RADIUS_KM ** 2 / 2) * F.abs(F.col("_sphere"))).alias("area_km2"),
        a.alias("planar_area"),
        F.try_divide(F.col("_cx"), a * 6).alias("cx"),
        F.try_divide(F.col("_cy"), a * 6).alias("cy"))


def feature_areas(measures: DataFrame) -> DataFrame:
    """Area per feature: outer rings minus holes, summed over polygons."""
    signed = F.when(F.col("ring") == 0, F.col("area_km2")).otherwise(-F.col("area_km2"))
    return measures.groupBy(*FEATURE_KEY).agg(
        F.count_distinct("polygon").cast("int").alias("n_polygons"),
        F.count_if(F.col("ring") > 0).cast("int").alias("n_holes"),
        F.sum(signed).alias("area_km2"))


def feature_centroids(measures: DataFrame) -> DataFrame:
    """Area-weighted centre per feature; holes weigh negatively."""
    a = F.abs(F.col("planar_area"))
    w = F.when(F.col("planar_area") != 0,
               F.when(F.col("ring") == 0, a).otherwise(-a))
    g = measures.groupBy(*FEATURE_KEY).agg(
        F.sum(w).alias("_w"), F.sum(w * F.col("cx")).alias("_wx"),
        F.sum(w * F.col("cy")).alias("_wy"))
    ok = F.col("_w").isNotNull() & (F.col("_w") != 0)
    return g.select(*FEATURE_KEY,
                    F.when(ok, F.col("_wx") / F.col("_w")).alias("centroid_lon"),
                    F.when(ok, F.col("_wy") / F.col("_w")).alias("centroid_lat"))


def feature_bboxes(vertices: DataFrame) -> DataFrame:
    """Least and greatest longitude and latitude per feature.

    Takes ring vertices or the unordered ``feature_points``; both hold the
    same coordinates.
    """
    return vertices.groupBy(*FEATURE_KEY).agg(
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"))


def point_in_features(points: DataFrame, segments: DataFrame, point_id: str,
                      x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Even-odd test of each point against the feature it is paired with.

    ``points`` holds ``point_id``, the feature key and the coordinates; a point
    on an edge counts as inside. Returns ``(point_id, inside)``; null
    coordinates give null. Each point meets only its own feature's edges.
    """
    p = points.select(point_id, *FEATURE_KEY, F.col(x).alias("_px"), F.col(y).alias("_py"))
    j = p.filter(F.col("_px").isNotNull() & F.col("_py").isNotNull()).join(
        segments, list(FEATURE_KEY), "inner")
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    cross_x = F.try_divide((x2 - x1) * (py - y1), y2 - y1) + x1
    crossing = straddles & (px < cross_x)
    on_edge = (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0) & \
        (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) & \
        (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    g = j.groupBy(point_id).agg(F.count_if(crossing).alias("_n"),
                                F.max(on_edge.cast("int")).alias("_edge"))
    res = g.select(point_id, ((F.col("_edge") == 1) | (F.col("_n") % 2 == 1)).alias("inside"))
    return points.select(point_id).join(res, point_id, "left")


def shared_arcs(features: DataFrame) -> DataFrame:
    """Pairs of features of one object and document that reference a common arc.

    ``(doc_id, object_name, feature_a, feature_b, shared_arcs)`` with
    ``feature_a < feature_b``. Each arc is shared by the few shapes that border
    along it, so the self join stays proportional to the number of borders.
    """
    used = arc_refs(features).select("doc_id", "object_name", "feature_index", "arc").distinct()
    a = used.select("doc_id", "object_name", "arc", F.col("feature_index").alias("feature_a"))
    b = used.select("doc_id", "object_name", "arc", F.col("feature_index").alias("feature_b"))
    pairs = a.join(b, ["doc_id", "object_name", "arc"]).filter(
        F.col("feature_a") < F.col("feature_b"))
    return pairs.groupBy("doc_id", "object_name", "feature_a", "feature_b").agg(
        F.count(F.lit(1)).cast("int").alias("shared_arcs"))

