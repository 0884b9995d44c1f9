"""Maps for other tools: thinned boundaries, GeoJSON shapes, and points matched to shapes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.operators import geometry as geo
from regionstats.plans.rates import regional_rates
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_OBJECT, banded_regions
from regionstats.plans.world_map import COUNTRY_OBJECT
from regionstats.session import new_work_dir
from regionstats.sources.tables import Tables

TOLERANCE = 0.002
CELL_DEGREES = 10

FEATURE_PROPERTIES = ("doc_id bigint, feature_index int, state string, crimes_per_10k_population double, "
                      "crime_band string, band_colour string")
FEATURE_SCHEMA = f"type string, properties struct<{FEATURE_PROPERTIES}>, geometry struct<type string, coordinates string>"


def kept_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Positions of the points of one line that a Douglas-Peucker thinning keeps; both ends always."""
    keep = np.zeros(len(x), dtype=bool)
    keep[[0, -1]] = True
    spans = [(0, len(x) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        square = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / square, 0, 1) if square else np.zeros(len(px))
        distance = np.hypot(px - along * dx, py - along * dy)
        far = int(distance.argmax())
        if distance[far] > tolerance:
            middle = a + 1 + far
            keep[middle] = True
            spans += [(a, middle), (middle, b)]
    return np.flatnonzero(keep).astype(np.int32)


def simplified_boundaries(shapes: Shapes, tolerance: float = TOLERANCE) -> DataFrame:
    """Ring vertices left after thinning every arc, with the positions they had before.

    Arcs are thinned once each, before shapes use them, so neighbours keep the
    same points along a common border. A task holds one arc at a time.
    """
    @F.pandas_udf("array<int>")
    def kept(lon: pd.Series, lat: pd.Series) -> pd.Series:
        return pd.Series([kept_points(np.asarray(x), np.asarray(y), tolerance)
                          for x, y in zip(lon, lat, strict=True)])

    points = F.array_sort(F.collect_list(F.struct("pos", "lon", "lat")))
    arcs = shapes.arc_points().groupBy("doc_id", "arc").agg(points.alias("points"))
    thinned = arcs.select("doc_id", "arc", "points",
                          F.explode(kept(F.col("points.lon"), F.col("points.lat"))).alias("pos"))
    point = F.get("points", F.col("pos"))
    return geo.ring_vertices(shapes.features, shapes.valid, thinned.select(
        "doc_id", "arc", "pos", point["lon"].alias("lon"), point["lat"].alias("lat")))


def write_state_geojson(shapes: Shapes, banded: DataFrame, path: str) -> None:
    """Write one GeoJSON Feature a line for every state shape, replacing earlier output.

    Missing properties are JSON null; so is the geometry of a shape without one.
    """
    def as_json(value: Column) -> Column:
        return F.to_json(value, {"ignoreNullFields": "false"})

    def geometry(kind: str, coordinates: Column) -> Column:
        return as_json(F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates")))

    kinds = shapes.features.select("doc_id", "feature_index", "geometry_type")
    polygons = shapes.polygons().drop("object_name")
    rows = banded.join(kinds, ["doc_id", "feature_index"]).join(polygons, ["doc_id", "feature_index"], "left")
    properties = F.struct(*[part.split()[0] for part in FEATURE_PROPERTIES.split(", ")])
    shape = (F.when(F.col("polygons").isNull(), F.lit("null"))
              .when(F.col("geometry_type") == "Polygon", geometry("Polygon", F.get("polygons", F.lit(0))))
              .otherwise(geometry("MultiPolygon", F.col("polygons"))))
    rows.select(F.concat(F.lit('{"type":"Feature","properties":'), as_json(properties),
                         F.lit(',"geometry":'), shape, F.lit("}")).alias("value")).write.mode("overwrite").text(path)


def read_state_geojson(spark: SparkSession, path: str) -> DataFrame:
    """The written features; a Polygon's coordinates are wrapped as those of one polygon."""
    rows = spark.read.schema(FEATURE_SCHEMA).json(path)
    raw = F.col("geometry.coordinates")
    coordinates = (F.when(F.col("geometry.type") == "Polygon", F.array(F.from_json(raw, "array<array<array<double>>>")))
                    .when(F.col("geometry.type") == "MultiPolygon",
                          F.from_json(raw, "array<array<array<array<double>>>>")))
    return rows.select("properties.*", coordinates.alias("coordinates"))


def features_at(shapes: Shapes, places: DataFrame) -> DataFrame:
    """``(longitude, latitude, feature key)``: every shape in which each distinct point of ``places`` lies.

    Points meet shapes whose extent covers the same cell of a coarse grid, then
    those whose extent holds the point; only these pairs are tested against the
    shape's edges. A point without a coordinate lies nowhere.
    """
    def cell(degrees: Column | str, last: int) -> Column:
        number = F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) / CELL_DEGREES)
        return F.greatest(F.least(number, F.lit(last)), F.lit(-last)).cast("int")

    def cells(low: str, high: str, last: int) -> Column:
        return F.explode(F.sequence(cell(low, last), cell(high, last)))

    boxes = shapes.bboxes().withColumn("cell_x", cells("min_lon", "max_lon", 18))
    boxes = boxes.withColumn("cell_y", cells("min_lat", "max_lat", 9))
    places = places.select("longitude", "latitude").dropna().distinct()
    pairs = (places.withColumn("cell_x", cell("longitude", 18)).withColumn("cell_y", cell("latitude", 9))
                   .join(boxes, ["cell_x", "cell_y"])
                   .filter(F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
                           & F.col("latitude").between(F.col("min_lat"), F.col("max_lat")))
                   .select(F.struct("longitude", "latitude", *geo.FEATURE_KEY).alias("pair"),
                           "longitude", "latitude", *geo.FEATURE_KEY))
    return geo.point_in_features(pairs, shapes.ring_segments(), "pair").filter("inside").select("pair.*")


def countries_by_place(shapes: Shapes, gazetteer: DataFrame, name_property: str = "NAME") -> DataFrame:
    """Every gazetteer row with each country shape that contains its point, by place alone.

    A row in no shape, or without a coordinate, stays with nulls.
    """
    named = features_at(shapes, gazetteer).join(shapes.named(name_property, "shape_name"), list(geo.FEATURE_KEY))
    return gazetteer.join(named, ["longitude", "latitude"], "left").select(
        "country", "name", "doc_id", "feature_index", "shape_name",
        (F.col("name") == F.col("shape_name")).alias("same_name"))


def simplified_boundaries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simplified_boundaries(Shapes(Tables(spark, tables_dir).boundary_docs, reused=True))


def state_map_geojson_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    shapes = Shapes(t.boundary_docs, STATE_OBJECT, reused=True)
    banded = banded_regions(shapes, t.name_aliases, regional_rates(t.offence_counts, t.population_counts))
    path = new_work_dir(spark, "state_map_geojson")
    write_state_geojson(shapes, banded, path)
    return read_state_geojson(spark, path)


def countries_by_place_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return countries_by_place(Shapes(t.boundary_docs, COUNTRY_OBJECT, reused=True), t.gazetteer)
