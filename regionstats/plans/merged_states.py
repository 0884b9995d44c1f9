"""States merged with their neighbours: regions of enough people, and outlines of crime bands."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.operators import geometry as geo
from regionstats.operators.regions import joined_regions
from regionstats.plans.new_boundaries import rated_states
from regionstats.plans.rates import DEFAULT, regional_rates
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_OBJECT, banded_regions, resolved_shapes
from regionstats.session import Workspace
from regionstats.sources.tables import Tables

ENOUGH_PEOPLE = 1_000_000


def merged_regions(shapes: Shapes, aliases: DataFrame, figures: DataFrame, enough: float = ENOUGH_PEOPLE,
                   per: float = DEFAULT.per) -> DataFrame:
    """Every state shape with a rate and the figures of its region, which has ``enough`` people or no neighbour.

    Neighbours merge in order of how near their rates are, to two decimals, as long as one of the two regions is too
    small. ``figures`` has ``(state, total_crimes, people, rate)``; a state counts once for each of its shapes.
    """
    work = Workspace(figures.sparkSession, "merged_regions")
    rated = work.save(resolved_shapes(shapes, aliases).join(figures, "state").select(
        "doc_id", "feature_index", "state", "total_crimes", "people", "rate"), "rated")
    a, b = (rated.select("doc_id", F.col("feature_index").alias(f"feature_{side}"), F.col("rate").alias(f"rate_{side}"))
            for side in "ab")
    borders = shapes.adjacency().join(a, ["doc_id", "feature_a"]).join(b, ["doc_id", "feature_b"]).withColumn(
        "turn", F.round(F.abs(F.col("rate_a") - F.col("rate_b")) * 100).cast("long"))
    regions = joined_regions(rated.withColumnRenamed("people", "size"), borders, enough)
    placed = work.save(rated.join(regions, ["doc_id", "feature_index"]), "placed")
    sums = placed.groupBy("doc_id", "region_index").agg(
        F.sum("total_crimes").alias("region_crimes"), F.sum("people").alias("region_people"))
    return placed.join(sums, ["doc_id", "region_index"]).select(
        "doc_id", "feature_index", "state", "region_index", "region_crimes", "region_people",
        (F.col("region_crimes") / F.col("region_people") * per).alias("region_rate"))


def closed_walks(ends: list[list[float]]) -> list[list[int]]:
    """Lines put end to end until each walk is back where it began; every line is used once.

    Each line is ``[x1, y1, x2, y2]``. A walk lists line numbers, ``-i - 1`` where line ``i`` is walked backwards. Where a
    point ends an odd number of lines, a walk may stop short of its beginning.
    """
    leaving: dict[tuple[float, float], list[int]] = {}
    for i, (x1, y1, x2, y2) in enumerate(ends):
        leaving.setdefault((x2, y2), []).append(-i - 1)
        leaving.setdefault((x1, y1), []).append(i)
    used = [False] * len(ends)
    walks = []
    for first, (x1, y1, x2, y2) in enumerate(ends):
        if used[first]:
            continue
        used[first] = True
        walk, at = [first], (x2, y2)
        while at != (x1, y1):
            here = leaving[at]
            while here and used[here[-1] if here[-1] >= 0 else -here[-1] - 1]:
                here.pop()
            if not here:
                break
            step = here.pop()
            line = step if step >= 0 else -step - 1
            used[line] = True
            walk.append(step)
            at = tuple(ends[line][2:] if step >= 0 else ends[line][:2])
        walks.append(walk)
    return walks


def band_outlines(shapes: Shapes, banded: DataFrame) -> DataFrame:
    """One shape for each group of bordering states of the same crime band; states without a band are one band too.

    An arc stays where the group's rings pass it an odd number of times, so borders inside a group vanish. The rings are
    those arcs end to end. Shapes without a ring are left out.
    """
    work = Workspace(banded.sparkSession, "band_outlines")
    refs = geo.arc_refs(shapes.features).select("doc_id", "feature_index", "arc")
    drawn = work.save(banded.join(refs, ["doc_id", "feature_index"], "left_semi").select(
        "doc_id", "feature_index", "crime_band", F.lit(1.0).alias("size")), "drawn")
    a, b = (drawn.select("doc_id", F.col("feature_index").alias(f"feature_{side}"), F.col("crime_band").alias(f"band_{side}"))
            for side in "ab")
    borders = shapes.adjacency().join(a, ["doc_id", "feature_a"]).join(b, ["doc_id", "feature_b"]).filter(
        F.col("band_a").eqNullSafe(F.col("band_b"))).withColumn("turn", F.lit(0))
    placed = work.save(drawn.join(joined_regions(drawn, borders), ["doc_id", "feature_index"]), "placed")
    regions = placed.groupBy("doc_id", "region_index").agg(
        F.first("crime_band").alias("crime_band"), F.count("*").cast("int").alias("n_features"))
    outer = refs.join(placed, ["doc_id", "feature_index"]).groupBy("doc_id", "region_index", "arc").agg(
        F.count("*").alias("times")).filter("times % 2 = 1")
    points = shapes.arc_points().groupBy("doc_id", "arc").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.array("lon", "lat").alias("at"))))["at"].alias("points"))
    lines = work.save(outer.join(points, ["doc_id", "arc"]).groupBy("doc_id", "region_index").agg(
        F.array_sort(F.collect_list(F.struct("arc", "points"))).alias("lines")), "lines")

    def walks(ends: pa.Array) -> pa.Array:
        return pa.array([closed_walks(row) for row in ends.to_pylist()], pa.list_(pa.list_(pa.int32())))

    ends = F.transform("lines", lambda line: F.concat(F.element_at(line["points"], 1), F.element_at(line["points"], -1)))

    def walked(step: F.Column, place: F.Column) -> F.Column:
        line = F.get("lines", F.when(step < 0, -step - 1).otherwise(step))["points"]
        line = F.when(step < 0, F.reverse(line)).otherwise(line)
        return F.slice(line, F.when(place == 0, 1).otherwise(2), F.size(line))

    lines = lines.withColumn("walks", F.arrow_udf(walks, "array<array<int>>")(ends)).select(
        "doc_id", "region_index", F.col("lines.arc").cast("array<bigint>").alias("arcs"),
        F.transform("walks", lambda walk: F.flatten(F.transform(walk, walked))).alias("rings"))
    return regions.join(lines, ["doc_id", "region_index"], "left").select(
        "doc_id", "region_index", "crime_band", "n_features", F.coalesce("arcs", F.array().cast("array<bigint>")).alias("arcs"),
        F.coalesce("rings", F.array().cast("array<array<array<double>>>")).alias("rings"))


def merged_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    shapes = Shapes(t.boundary_docs, STATE_OBJECT, reused=True)
    return merged_regions(shapes, t.name_aliases, rated_states(t.offence_counts, t.population_counts))


def band_outlines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    shapes = Shapes(t.boundary_docs, STATE_OBJECT, reused=True)
    return band_outlines(shapes, banded_regions(shapes, t.name_aliases, regional_rates(t.offence_counts, t.population_counts)))
