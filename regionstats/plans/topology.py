"""Plain rings turned into TopoJSON documents whose neighbouring shapes share their borders."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.operators import geometry as geo
from regionstats.plans.shapes import Shapes
from regionstats.session import Workspace, new_work_dir
from regionstats.sources.boundaries import property_texts
from regionstats.sources.tables import Tables


def ring_points(polygons: DataFrame) -> DataFrame:
    """``(ring key, points)``: the ``[lon, lat]`` positions of each ring in order, the first not repeated at the end."""
    rings = polygons.select(*geo.FEATURE_KEY, F.posexplode("polygons").alias("polygon", "rings")).select(
        *geo.RING_KEY[:-1], F.posexplode("rings").alias("ring", "points"))
    points, size = F.col("points"), F.size("points")
    closed = (size > 1) & (F.get(points, F.lit(0)) == F.get(points, size - 1))
    return rings.withColumn("points", F.slice(points, 1, F.when(closed, size - 1).otherwise(size)))


def ring_cuts(rings: DataFrame) -> DataFrame:
    """``(ring key, points, cuts)``: with the places where the ring passes a junction.

    A point is a junction if rings pass it between different pairs of neighbouring points.
    """
    points, size = F.col("points"), F.size("points")

    def passed(point: Column, i: Column) -> Column:
        sides = F.get(points, (i + size - 1) % size), F.get(points, (i + 1) % size)
        return F.struct(i.alias("i"), point.alias("at"), F.least(*sides).alias("low"), F.greatest(*sides).alias("high"))

    seen = rings.select(*geo.RING_KEY, F.explode(F.transform(points, passed)).alias("p")).select(
        *geo.RING_KEY, "p.i", *[F.get(f"p.{name}", F.lit(k)).alias(f"{name}{k}") for name in ("at", "low", "high") for k in (0, 1)])
    place = Window.partitionBy("doc_id", "object_name", "at0", "at1")
    differ = [F.min(c).over(place) != F.max(c).over(place) for c in ("low0", "low1", "high0", "high1")]
    seen = seen.select(*geo.RING_KEY, F.struct("i", F.array("at0", "at1").alias("at"), reduce(or_, differ).alias("cut")).alias("p"))
    passes = F.col("passes")
    return seen.groupBy(*geo.RING_KEY).agg(F.array_sort(F.collect_list("p")).alias("passes")).select(
        *geo.RING_KEY, passes["at"].alias("points"), F.filter(passes, lambda p: p["cut"])["i"].alias("cuts"))


def ring_pieces(rings: DataFrame) -> DataFrame:
    """``(ring key, pos, piece)``: the parts of each ring between its junctions, both ends included.

    A ring without junctions is one piece that starts and ends at its least point.
    """
    points, size, cuts = F.col("points"), F.size("points"), F.col("cuts")

    def part(start: Column, end: Column) -> Column:
        """From one place to another; places from ``size`` on are those of the next time round."""
        return F.when(end < size, F.slice(points, start + 1, end - start + 1)).otherwise(
            F.concat(F.slice(points, start + 1, size - start), F.slice(points, 1, end - size + 1)))

    least = F.array_position(points, F.array_min(points)).cast("int") - 1
    between = F.transform(cuts, lambda cut, k: part(cut, F.coalesce(F.get(cuts, k + 1), F.get(cuts, F.lit(0)) + size)))
    pieces = F.when(F.size(cuts) == 0, F.array(part(least, least + size))).otherwise(between)
    return ring_cuts(rings).select(*geo.RING_KEY, F.posexplode(pieces).alias("pos", "piece"))


def arc_uses(shapes: Shapes) -> DataFrame:
    """``(ring key, pos, arc, ref, points, n_uses)``: the arcs of every ring in order.

    Pieces with the same points, forwards or backwards, are one arc. It runs in the direction whose points come first in
    order. Arcs are numbered within their document; ``ref`` is ``-arc - 1`` where a ring runs the other way. One use of each
    arc has its points and number of uses, the others have nulls.

    Shapes share borders only within their document, so its rings are brought together once, and all steps follow there.
    """
    rings = ring_points(shapes.polygons()).repartition(shapes.n_parts(), "doc_id")
    uses = ring_pieces(rings).withColumn("points", F.least("piece", F.reverse("piece")))
    uses = uses.select(*geo.RING_KEY, "pos", "points", (F.col("piece") == F.col("points")).alias("forward"),
                       (F.dense_rank().over(Window.partitionBy("doc_id").orderBy("object_name", "points")) - 1).alias("arc"))
    same = Window.partitionBy("doc_id", "arc")
    first = F.row_number().over(same.orderBy(*geo.RING_KEY[2:], "pos")) == 1
    uses = uses.select(*geo.RING_KEY, "pos", "arc", F.when(F.col("forward"), F.col("arc")).otherwise(-F.col("arc") - 1).alias("ref"),
                       F.when(first, F.col("points")).alias("points"), F.when(first, F.count("*").over(same)).cast("int").alias("n_uses"))
    return Workspace(shapes.docs.sparkSession, "topology").save(uses, "uses")


def shared_arcs(uses: DataFrame) -> DataFrame:
    """``(doc_id, object_name, arc, points, n_uses)``: every arc once."""
    return uses.filter("n_uses IS NOT NULL").select("doc_id", "object_name", "arc", "points", "n_uses")


def feature_refs(uses: DataFrame) -> DataFrame:
    """``(feature key, polygons)``: the arc references of every ring of every polygon, in order."""
    def gathered(df: DataFrame, keys: tuple[str, ...], order: str, value: str) -> DataFrame:
        items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("order"), F.col(value).alias("value"))))
        return df.groupBy(*keys).agg(items["value"].alias("parts"))

    rings = gathered(uses, geo.RING_KEY, "pos", "ref")
    polygons = gathered(rings, geo.RING_KEY[:-1], "ring", "parts")
    return gathered(polygons, geo.FEATURE_KEY, "polygon", "parts").withColumnRenamed("parts", "polygons")


def write_topojson(shapes: Shapes, uses: DataFrame, path: str) -> None:
    """Write a table ``(doc_id, path, body)`` of TopoJSON documents, replacing earlier output.

    There is one for every valid document of ``shapes``, with all its shapes and their properties; positions are plain
    degrees, so they come back exactly.
    """
    def listed(items: Column) -> Column:
        return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))

    def in_order(order: str, text: Column) -> Column:
        return F.array_sort(F.collect_list(F.struct(F.col(order), text.alias("text"))))["text"]

    arcs = shared_arcs(uses).groupBy("doc_id").agg(listed(in_order("arc", F.to_json("points"))).alias("arcs"))
    rows = shapes.features.select(*geo.FEATURE_KEY, "geometry_type").join(
        feature_refs(uses), list(geo.FEATURE_KEY), "left").join(
        property_texts(shapes.docs), list(geo.FEATURE_KEY), "left")
    polygons = F.coalesce("polygons", F.array().cast("array<array<array<int>>>"))
    drawn = F.when(F.col("geometry_type") == "Polygon", F.to_json(F.coalesce(F.get(polygons, F.lit(0)), F.array().cast("array<array<int>>"))))
    kind = F.when(F.col("geometry_type").isNull(), F.lit('{"type":null')).otherwise(
        F.concat(F.lit('{"type":"'), "geometry_type", F.lit('","arcs":'), drawn.otherwise(F.to_json(polygons))))
    shape = F.concat(kind, F.lit(',"properties":'), F.coalesce("properties", F.lit("null")), F.lit("}"))
    name = F.to_json(F.array("object_name"))
    objects = rows.groupBy("doc_id", "object_name").agg(listed(in_order("feature_index", shape)).alias("shapes")).select(
        "doc_id", F.concat(name.substr(F.lit(2), F.length(name) - 2), F.lit(':{"type":"GeometryCollection","geometries":'), "shapes", F.lit("}")).alias("text"))
    objects = objects.groupBy("doc_id").agg(F.array_join(F.array_sort(F.collect_list("text")), ",").alias("objects"))
    body = F.concat(F.lit('{"type":"Topology","arcs":'), F.coalesce("arcs", F.lit("[]")),
                    F.lit(',"objects":{'), F.coalesce("objects", F.lit("")), F.lit("}}"))
    valid = shapes.valid.select("doc_id").join(shapes.docs.select("doc_id", "path"), "doc_id")
    valid.join(arcs, "doc_id", "left").join(objects, "doc_id", "left").select("doc_id", "path", body.alias("body")).write.mode(
        "overwrite").parquet(path)


def run_topojson(shapes: Shapes, path: str) -> DataFrame:
    """Write the documents and return their arcs, ``(doc_id, object_name, points, n_uses)``."""
    uses = arc_uses(shapes)
    write_topojson(shapes, uses, path)
    return shared_arcs(uses).drop("arc")


def topojson_from_rings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_topojson(Shapes(Tables(spark, tables_dir).boundary_docs, reused=True), new_work_dir(spark, "topojson"))
