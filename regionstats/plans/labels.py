"""Labels of the state map: which ones to show, and points that lie well inside their shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.operators.interior import deepest_points
from regionstats.plans.rates import DEFAULT, state_people
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_OBJECT, label_positions_with_fallback
from regionstats.session import Workspace
from regionstats.sources.tables import Tables

LETTER_WIDTH, LINE_HEIGHT = 6.0, 10.0
CELL = 60.0


def visible_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, feature_index, state, x, y, visible)``: labels chosen by ``people``, most first, so that none overlap.

    ``labels`` has the first five columns and ``people``. A label is hidden only by a visible one that precedes it; ties
    go by ``doc_id`` and ``feature_index``. A label without a position is hidden; one without text takes no room and is shown.

    In each round every cell of a grid names the first label left in it. A label that is first in all its cells is
    shown, and those it overlaps are hidden. A cell has at most one new label in a round, so work grows with the labels
    in a cell, not with their pairs.
    """
    work = Workspace(labels.sparkSession, "visible_labels")
    rank = F.struct(F.col("people").isNull().alias("unknown"), (-F.col("people")).alias("fewer"), "doc_id", "feature_index")
    wide = F.length("state") * LETTER_WIDTH / 2
    boxes = labels.dropna(subset=["x", "y", "state"]).filter("state <> ''").select(rank.alias("rank"), F.struct(
        (F.col("x") - wide).alias("x1"), (F.col("x") + wide).alias("x2"),
        (F.col("y") - LINE_HEIGHT / 2).alias("y1"), (F.col("y") + LINE_HEIGHT / 2).alias("y2")).alias("box"))
    along = F.sequence(F.floor(F.col("box.x1") / CELL), F.floor(F.col("box.x2") / CELL))
    up = F.sequence(F.floor(F.col("box.y1") / CELL), F.floor(F.col("box.y2") / CELL))
    left = boxes.select("*", (F.size(along) * F.size(up)).alias("cells"), F.explode(along).alias("column"), up.alias("rows"))
    left = work.save(left.select("rank", "box", "cells", "column", F.explode("rows").alias("row")), "left")
    shown = [boxes.select("rank").limit(0)]
    while not left.isEmpty():
        firsts = left.groupBy("column", "row").agg(F.min(F.struct("rank", "box", "cells")).alias("first"))
        new = firsts.groupBy("first").count().filter(F.col("count") == F.col("first.cells"))
        new = work.save(new.select("first.rank", "first.box"), "shown")
        shown.append(new.select("rank"))
        near = left.join(new.withColumnsRenamed({"rank": "new_rank", "box": "new"}), F.col("rank") == F.col("new_rank"))
        near = near.select("column", "row", "new")
        overlap = ((F.col("box.x1") < F.col("new.x2")) & (F.col("new.x1") < F.col("box.x2"))
                   & (F.col("box.y1") < F.col("new.y2")) & (F.col("new.y1") < F.col("box.y2")))
        settled = left.join(near, ["column", "row"]).filter(overlap).select("rank").distinct()
        left = work.save(left.join(settled, "rank", "left_anti"), "left")
    chosen = reduce(DataFrame.unionByName, shown).select("rank.doc_id", "rank.feature_index", F.lit(True).alias("shown"))
    no_room = F.col("x").isNotNull() & F.col("y").isNotNull() & (F.coalesce(F.length("state"), F.lit(0)) == 0)
    return labels.join(chosen, ["doc_id", "feature_index"], "left").select(
        "doc_id", "feature_index", "state", "x", "y", F.coalesce("shown", no_room).alias("visible"))


def visible_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    places = label_positions_with_fallback(Shapes(t.boundary_docs, STATE_OBJECT, reused=True), t.name_aliases, t.label_anchors)
    people = state_people(t.population_counts, DEFAULT.year)
    labels = places.join(people, "state", "left").select("doc_id", "feature_index", "state", "x", "y", "people")
    return visible_labels(Workspace(spark, "visible_labels").save(labels, "labels"))


def interior_label_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deepest point of every shape."""
    return deepest_points(Shapes(Tables(spark, tables_dir).boundary_docs, reused=True).polygons())
