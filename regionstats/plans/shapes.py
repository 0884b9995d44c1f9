"""Boundary jobs: features, decoded arcs, rings and per-shape measures.

All jobs start from the raw documents table. Documents that are not valid
JSON give no shapes; ``boundary_integrity`` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.operators import geometry as geo
from regionstats.session import Workspace, new_work_dir
from regionstats.sources import boundaries as bnd
from regionstats.sources.tables import Tables


class Shapes:
    """The decoded boundary tables of one set of documents, built lazily.

    ``object_name`` limits the shapes to one object (``adm1`` states or
    ``adm0`` countries); arcs are decoded for the whole document either way.
    ``reused`` writes the parsed documents to the shared folder once; jobs that
    need shapes and arcs then read columns instead of parsing the text again.
    """

    def __init__(self, docs: DataFrame, object_name: str | None = None, reused: bool = False):
        self.docs = docs
        self.object_name = object_name
        self.valid = bnd.valid_documents(docs)
        if reused:
            self.valid = Workspace(docs.sparkSession, "boundaries").save(self.valid, "documents")
        self.features = bnd.features(self.valid, object_name)

    def arc_points(self, with_next: bool = False) -> DataFrame:
        return geo.arc_points(self.valid, with_next)

    def n_parts(self) -> int:
        """Tasks for work on whole shapes: few bytes make much of it, so it is spread over all cores whatever its size."""
        spark = self.docs.sparkSession
        return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def polygons(self) -> DataFrame:
        """``(feature key, polygons)`` of every shape with points; each document is put together in one row."""
        return geo.feature_polygons(self.valid.repartition(self.n_parts(), "doc_id"), self.object_name)

    def ring_vertices(self) -> DataFrame:
        return geo.ring_vertices(self.features, self.valid)

    def feature_points(self) -> DataFrame:
        return geo.feature_points(self.features, self.valid)

    def ring_segments(self) -> DataFrame:
        return geo.ring_segments(self.features, self.valid)

    def ring_measures(self) -> DataFrame:
        return geo.ring_measures(self.ring_segments())

    def areas(self) -> DataFrame:
        return geo.feature_areas(self.ring_measures())

    def centroids(self) -> DataFrame:
        return geo.feature_centroids(self.ring_measures())

    def bboxes(self) -> DataFrame:
        return geo.feature_bboxes(self.feature_points())

    def adjacency(self) -> DataFrame:
        return geo.shared_arcs(self.features)

    def named(self, property_name: str, alias: str) -> DataFrame:
        """``(doc_id, object_name, feature_index, <alias>)`` from one property."""
        return self.features.select(*geo.FEATURE_KEY,
                                    F.col("properties")[property_name].alias(alias))


def run_boundary_features(docs: DataFrame, path: str) -> DataFrame:
    """Write the feature table and what it leaves out, replacing earlier output; return the table.

    ``features`` holds the shapes, ``quarantine/documents`` the documents that are
    not valid JSON and ``quarantine/geometries`` the geometries of other types.
    """
    parsed = Workspace(docs.sparkSession, "boundaries").save(bnd.parse_documents(docs).drop("body"), "parsed")
    valid = bnd.valid_parsed(parsed)
    outputs = {"features": bnd.features(valid),
               "quarantine/documents": parsed.filter("NOT valid_json").select(
                   "doc_id", "path", F.lit("invalid_json").alias("reason")),
               "quarantine/geometries": bnd.quarantined_features(valid)}
    for name, table in outputs.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    return docs.sparkSession.read.parquet(f"{path}/features")


def run_boundary_integrity(docs: DataFrame, path: str) -> DataFrame:
    """Write one report row per document, failed ones included, and return the written report."""
    boundary_integrity(docs).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def boundary_integrity(docs: DataFrame) -> DataFrame:
    """One report row per document: parse, references, unused arcs, open rings.

    Every measure is a per-document aggregate over exploded geometries and
    arc references, joined back to the document list, so failed documents
    stay in the report with null counts.
    """
    documents = Workspace(docs.sparkSession, "boundaries").save(bnd.parse_documents(docs).drop("body"), "parsed")
    parsed = documents.select(
        "doc_id", "path", "valid_json",
        F.when(F.col("valid_json"), F.col("topo.transform").isNotNull()).alias("has_transform"),
        F.when(F.col("valid_json"), F.coalesce(F.size("topo.arcs"), F.lit(0)))
        .alias("n_arcs"))
    valid = bnd.valid_parsed(documents)
    geoms = bnd.all_geometries(valid).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("g.type").isNull()).alias("n_null_geometries"))
    feats = bnd.features(valid)
    n_arcs = valid.select("doc_id", F.coalesce(F.size("arcs"), F.lit(0)).alias("_n_arcs"))
    refs = geo.arc_refs(feats).join(n_arcs, "doc_id")
    bad = (F.col("arc") >= F.col("_n_arcs"))
    ref_stats = refs.groupBy("doc_id").agg(
        F.count_if(bad).alias("n_bad_refs"),
        F.count_distinct(F.when(~bad, F.col("arc"))).alias("_n_used"))
    ends = _arc_ends(valid)
    r = refs.join(ends, ["doc_id", "arc"], "left")
    rev = F.col("reversed")
    start = F.struct(F.when(rev, F.col("last_x")).otherwise(F.col("first_x")).alias("x"),
                     F.when(rev, F.col("last_y")).otherwise(F.col("first_y")).alias("y"))
    end = F.struct(F.when(rev, F.col("first_x")).otherwise(F.col("last_x")).alias("x"),
                   F.when(rev, F.col("first_y")).otherwise(F.col("last_y")).alias("y"))
    rings = r.groupBy(*geo.RING_KEY).agg(
        F.max((bad | F.col("first_x").isNull()).cast("int")).alias("_bad"),
        F.min_by(start, F.col("k")).alias("_start"),
        F.max_by(end, F.col("k")).alias("_end"))
    is_open = ((F.col("_bad") == 1) | F.col("_start.x").isNull() | F.col("_end.x").isNull()
               | (F.col("_start.x") != F.col("_end.x")) | (F.col("_start.y") != F.col("_end.y")))
    open_rings = rings.groupBy("doc_id").agg(F.count_if(is_open).alias("n_open_rings"))
    out = (parsed.join(geoms, "doc_id", "left").join(ref_stats, "doc_id", "left")
                 .join(open_rings, "doc_id", "left"))

    def count(c: F.Column) -> F.Column:
        return F.when(F.col("valid_json"), F.coalesce(c, F.lit(0))).cast("int")

    return out.select(
        "doc_id", "path", "valid_json", "has_transform",
        count(F.col("n_features")).alias("n_features"),
        count(F.col("n_null_geometries")).alias("n_null_geometries"),
        count(F.col("n_arcs")).alias("n_arcs"),
        count(F.col("n_bad_refs")).alias("n_bad_refs"),
        count(F.col("n_arcs") - F.coalesce(F.col("_n_used"), F.lit(0))).alias("n_unused_arcs"),
        count(F.col("n_open_rings")).alias("n_open_rings"))


def _arc_ends(valid: DataFrame) -> DataFrame:
    """First and last decoded point of every arc, from sums over the arc array."""
    arcs = valid.select("doc_id", "scale", "translate",
                        F.posexplode("arcs").alias("arc", "pts"))
    has_t = F.col("scale").isNotNull() & F.col("translate").isNotNull()

    def total(i: int) -> F.Column:
        return F.aggregate("pts", F.lit(0).cast("long"),
                           lambda acc, p: acc + p[i].cast("long"))

    def decoded(i: int, delta_sum: F.Column, absolute: F.Column) -> F.Column:
        return F.when(has_t, delta_sum * F.col("scale")[i] + F.col("translate")[i]) \
                .otherwise(absolute)

    first = F.get(F.col("pts"), 0)
    last = F.get(F.col("pts"), F.size("pts") - 1)
    return arcs.select(
        "doc_id", F.col("arc").cast("int"),
        F.when(F.size("pts") > 0, decoded(0, first[0].cast("long"), first[0])).alias("first_x"),
        F.when(F.size("pts") > 0, decoded(1, first[1].cast("long"), first[1])).alias("first_y"),
        F.when(F.size("pts") > 0, decoded(0, total(0), last[0])).alias("last_x"),
        F.when(F.size("pts") > 0, decoded(1, total(1), last[1])).alias("last_y"))


# ---------------------------------------------------------------- from tables

def boundary_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_boundary_features(Tables(spark, tables_dir).boundary_docs, new_work_dir(spark, "boundary_features"))


def arc_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shapes(Tables(spark, tables_dir).boundary_docs).arc_points()


def ring_vertices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shapes(Tables(spark, tables_dir).boundary_docs, reused=True).ring_vertices()


def boundary_integrity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_boundary_integrity(Tables(spark, tables_dir).boundary_docs, new_work_dir(spark, "boundary_integrity"))


def feature_bboxes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shapes(Tables(spark, tables_dir).boundary_docs, reused=True).bboxes()


def feature_areas_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shapes(Tables(spark, tables_dir).boundary_docs, reused=True).areas()


def feature_centroids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shapes(Tables(spark, tables_dir).boundary_docs, reused=True).centroids()


def region_adjacency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shapes(Tables(spark, tables_dir).boundary_docs).adjacency()
