"""TopoJSON boundary documents as tables.

One row of the input holds one whole document. Documents are parsed with a
declared schema; a document that is not valid JSON is set aside. Each
geometry's ``arcs`` is first captured as raw JSON text and then parsed by its
type, so Polygons (depth 2) and MultiPolygons (depth 3) can share a column:
a Polygon is wrapped as a MultiPolygon of one polygon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("arcs", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])

TOPOLOGY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("arcs", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    T.StructField("transform", T.StructType([
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("translate", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("objects", T.MapType(T.StringType(), T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("geometries", T.ArrayType(GEOMETRY)),
    ]))),
])

ARCS_TYPE = "array<array<array<bigint>>>"
SUPPORTED_TYPES = ("Polygon", "MultiPolygon")


def is_json(text: Column) -> Column:
    """Whether ``text`` is one JSON value and nothing else; false for null.

    Spark's parser stops after the first value. The text is therefore parsed as the only
    element of an array and as the only value of an object: whatever may follow a value in
    both is white space.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    value = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(element) == 1) & (F.size(value) == 1), F.lit(False))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``topo`` (the parsed document) and ``valid_json`` to each document row.

    Parts of a valid document that are not of the declared type are null in ``topo``.
    """
    parsed = F.struct(F.from_json(F.col(body), TOPOLOGY).alias("topo"), is_json(F.col(body)).alias("valid_json"))
    # Parsing inside a generator evaluates it once per document: filters on the
    # parsed value cannot be pushed below the generator and re-parse the text.
    return docs.select("*", F.inline(F.array(parsed)))


def valid_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, arcs, scale, translate, objects)`` of every valid document."""
    return valid_parsed(parse_documents(docs))


def valid_parsed(parsed: DataFrame) -> DataFrame:
    """The parts of every valid document of a table that ``parse_documents`` gave."""
    p = parsed.filter("valid_json")
    return p.select("doc_id", F.col("topo.arcs").alias("arcs"),
                    F.col("topo.transform.scale").alias("scale"),
                    F.col("topo.transform.translate").alias("translate"),
                    F.col("topo.objects").alias("objects"))


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, path)`` of documents that are not valid JSON."""
    return parse_documents(docs).filter(~F.col("valid_json")).select("doc_id", "path")


def geometry_arcs(geometry_type: F.Column, raw_arcs: F.Column) -> F.Column:
    """Arc references as polygons, rings, indices; a Polygon becomes one polygon."""
    return (F.when(geometry_type == "Polygon",
                   F.array(F.from_json(raw_arcs, "array<array<bigint>>")))
             .when(geometry_type == "MultiPolygon", F.from_json(raw_arcs, ARCS_TYPE)))


def all_geometries(valid_docs: DataFrame) -> DataFrame:
    """Every geometry of every object: ``(doc_id, object_name, feature_index, g)``."""
    objs = valid_docs.select("doc_id", F.explode("objects").alias("object_name", "obj"))
    return objs.select("doc_id", "object_name",
                       F.posexplode(F.col("obj.geometries")).alias("feature_index", "g"))


def features(valid_docs: DataFrame, object_name: str | None = None) -> DataFrame:
    """One row per Polygon, MultiPolygon or null geometry.

    Columns: ``doc_id, object_name, feature_index, geometry_type, properties, arcs``.
    """
    g = all_geometries(valid_docs)
    if object_name is not None:
        g = g.filter(F.col("object_name") == F.lit(object_name))
    gtype = F.col("g.type")
    g = g.filter(gtype.isNull() | gtype.isin(list(SUPPORTED_TYPES)))
    return g.select("doc_id", "object_name", F.col("feature_index").cast("int"),
                    gtype.alias("geometry_type"), F.col("g.properties").alias("properties"),
                    geometry_arcs(gtype, F.col("g.arcs")).alias("arcs"))


def property_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, object_name, feature_index, properties)``: the properties of every geometry as JSON text, types kept."""
    objects = F.from_json("body", "objects map<string, struct<geometries array<struct<properties string>>>>")["objects"]
    return docs.select("doc_id", F.explode(objects).alias("object_name", "obj")).select(
        "doc_id", "object_name", F.posexplode("obj.geometries").alias("feature_index", "g")).select(
        "doc_id", "object_name", "feature_index", "g.properties")


def quarantined_features(valid_docs: DataFrame) -> DataFrame:
    """Geometries of a type other than Polygon or MultiPolygon."""
    g = all_geometries(valid_docs)
    return g.filter(F.col("g.type").isNotNull() & ~F.col("g.type").isin(list(SUPPORTED_TYPES))
                    ).select("doc_id", "object_name", F.col("feature_index").cast("int"),
                             F.col("g.type").alias("geometry_type"))


def boundary_features(docs: DataFrame) -> DataFrame:
    """The feature table of a set of raw documents."""
    return features(valid_documents(docs))
