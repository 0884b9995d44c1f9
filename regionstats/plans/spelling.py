"""Shape names within two edits of names that match no shape.

If two texts differ in at most two characters, one of three parts of the first stands unchanged in the
second, at most two places away. Names therefore meet by an equi-join on parts of shape names, and only
pairs that share a part are compared in full. A name has at most 75 such keys, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.plans.rates import DEFAULT, RateSpec
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_NAME_PROPERTY, STATE_OBJECT
from regionstats.plans.world_map import COUNTRY_NAME_PROPERTY, COUNTRY_OBJECT
from regionstats.session import Workspace
from regionstats.sources.tables import Tables

EDITS = 2


def _part(text: Column, size: Column, part: Column, shift: Column) -> Column:
    """A key from ``text``: its letters at the place, moved by ``shift``, of one part of a text of ``size`` letters."""
    parts = EDITS + 1
    begin, end = F.floor(size * part / parts), F.floor(size * (part + 1) / parts)
    fits = (begin + shift >= 0) & (end + shift <= F.length(text))
    letters = F.substring(text, (begin + shift + 1).cast("int"), (end - begin).cast("int"))
    return F.when(fits, F.struct(size.cast("int").alias("size"), part.cast("int").alias("part"), letters.alias("letters")))


def _range(low: int, high: int) -> Column:
    return F.sequence(F.lit(low), F.lit(high))


def near_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``(level, name, shape_name, distance)`` of names within ``EDITS`` edits of a known name of their level.

    ``names`` has columns ``level`` and ``name``, ``known`` has ``level`` and ``shape_name``. Case doesn't count. Names
    that are known as they are, and nulls, are left out; repeated rows change nothing.
    """
    known = known.dropna().distinct()
    unknown = names.dropna().distinct().join(known.withColumnRenamed("shape_name", "name"), ["level", "name"], "left_anti")
    low = F.lower("name")
    keys = F.flatten(F.transform(_range(-EDITS, EDITS), lambda more: F.flatten(F.transform(
        _range(0, EDITS), lambda part: F.transform(_range(-EDITS, EDITS), lambda shift: _part(
            low, F.greatest(F.length(low) + more, F.lit(0)), part, shift))))))
    sought = unknown.select("level", "name", F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))
    low = F.lower("shape_name")
    own = F.transform(_range(0, EDITS), lambda part: _part(low, F.length(low), part, F.lit(0)))
    index = known.select("level", "shape_name", F.explode(own).alias("key"))
    pairs = sought.join(index, ["level", "key"]).select("level", "name", "shape_name").distinct()
    distance = F.levenshtein(F.lower("name"), F.lower("shape_name"), EDITS)
    return pairs.select("*", distance.alias("distance")).filter("distance >= 0")


def misspelt_names(countries: Shapes, states: Shapes, gazetteer: DataFrame, reports: DataFrame, offences: DataFrame,
                   population: DataFrame, spec: RateSpec = DEFAULT) -> DataFrame:
    """Suggestions for country and state names that no shape has."""
    def level(name: str, table: DataFrame, column: Column | str, alias: str = "name") -> DataFrame:
        return table.select(F.lit(name).alias("level"), (F.col(column) if isinstance(column, str) else column).alias(alias)).distinct()

    names = (level("country", gazetteer, "name").unionByName(level("country", reports, "country"))
             .unionByName(level("state", offences, "state").unionByName(level("state", population, "state"))
                          .filter(F.col("name") != spec.national)))
    known = (level("country", countries.features, F.col("properties")[COUNTRY_NAME_PROPERTY], "shape_name")
             .unionByName(level("state", states.features, F.col("properties")[STATE_NAME_PROPERTY], "shape_name")))
    known = Workspace(known.sparkSession, "spelling").save(known, "known")
    return near_names(names, known)


def misspelt_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return misspelt_names(Shapes(t.boundary_docs, COUNTRY_OBJECT), Shapes(t.boundary_docs, STATE_OBJECT), t.gazetteer,
                          t.case_reports, t.offence_counts, t.population_counts)
