"""A register of places: which spellings of a state's name in different tables mean the same one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.operators.geometry import FEATURE_KEY
from regionstats.operators.graph import connected_components
from regionstats.plans.published_maps import features_at
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_NAME_PROPERTY, STATE_OBJECT
from regionstats.session import Workspace
from regionstats.sources.tables import Tables


def place_register(shapes: Shapes, offences: DataFrame, population: DataFrame, aliases: DataFrame,
                   labels: DataFrame) -> DataFrame:
    """``(spelling, place, in_offences, in_population, in_shapes, in_labels)``: every spelling once.

    Spellings mean one place if they differ in white space and case only, if an alias row holds both, or if one stands on
    labels alone and a label's point lies in a single shape, which has the other. ``place`` is the least of them that the
    offences use, or the least of all. Null names are no spellings.
    """
    work = Workspace(offences.sparkSession, "place_register")
    shape_names = shapes.named(STATE_NAME_PROPERTY, "name")
    tables = {"offences": offences.select("state"), "population": population.select("state"), "shapes": shape_names.select("name"),
              "labels": labels.select("state"), "aliases": aliases.select(F.explode(F.array("alias", "name")))}
    seen = reduce(DataFrame.unionByName, (names.toDF("spelling").dropna().distinct().withColumn("source", F.lit(source))
                                          for source, names in tables.items()))
    spellings = work.save(seen.groupBy("spelling").agg(
        *[F.bool_or(F.col("source") == source).alias(f"in_{source}") for source in tables]), "spellings")

    key = F.regexp_replace(F.lower("spelling"), r"(?U)\s", "")
    keyed = spellings.select("spelling", key.alias("key"))
    alike = keyed.join(keyed.groupBy("key").agg(F.min("spelling").alias("least")), "key").select("spelling", "least")
    unknown = spellings.filter("in_labels AND NOT (in_offences OR in_population OR in_shapes OR in_aliases)")
    points = labels.join(unknown, labels["state"] == unknown["spelling"]).select("spelling", "longitude", "latitude").distinct()
    around = features_at(shapes, points).groupBy("longitude", "latitude").agg(
        F.count("*").alias("shapes"), F.first(F.struct(*FEATURE_KEY)).alias("feature")).filter("shapes = 1")
    placed = points.join(around.select("longitude", "latitude", "feature.*"), ["longitude", "latitude"]).join(
        shape_names, list(FEATURE_KEY)).select("spelling", "name")
    links = reduce(DataFrame.union, (alike, aliases.select("alias", "name"), placed)).toDF("src", "dst")

    groups = connected_components(spellings.select(F.col("spelling").alias("id")), links).withColumnRenamed("id", "spelling")
    members = spellings.join(groups, "spelling")
    places = members.groupBy("component").agg(F.coalesce(
        F.min(F.when(F.col("in_offences"), F.col("spelling"))), F.min("spelling")).alias("place"))
    return members.join(places, "component").select(
        "spelling", "place", "in_offences", "in_population", "in_shapes", "in_labels")


def place_register_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return place_register(Shapes(t.boundary_docs, STATE_OBJECT, reused=True), t.offence_counts, t.population_counts,
                          t.name_aliases, t.label_anchors)
