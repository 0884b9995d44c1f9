"""The world maps: country shapes with one day's case figures, classes and labels.

Country shapes (object ``adm0``) are matched to case reports by exact name.
The case snapshot keeps the latest arrival per country and day; a map day's
figures are that snapshot restricted to the day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.functions.classify import (ACTIVE_CASE_CUTS, CASE_CLASS_COLOURS,
                                            PER_CAPITA_CUTS, log_position, threshold_class)
from regionstats.functions.names import concat_note
from regionstats.functions.numbers import fixed_decimals, log_offset, rate_per
from regionstats.functions.projections import equal_earth_uv, fit_to_view
from regionstats.operators import geometry as geo
from regionstats.operators.lookups import lookup_fields
from regionstats.plans.ingest import CASE_SNAPSHOT_SQL
from regionstats.plans.shapes import Shapes
from regionstats.sources.cases import case_snapshot, snapshot_on
from regionstats.sources.tables import Tables

COUNTRY_OBJECT = "adm0"
COUNTRY_NAME_PROPERTY = "NAME"
MAP_DAY = "2020-10-10"
WORLD_VIEW = (800.0, 400.0)


def country_shapes(shapes: Shapes) -> DataFrame:
    """``(doc_id, feature_index, name)`` of every country shape."""
    return shapes.features.select("doc_id", "feature_index",
                                  F.col("properties")[COUNTRY_NAME_PROPERTY].alias("name"))


def with_day_figures(shapes: Shapes, reports: DataFrame, day: str,
                     fields: Iterable[str]) -> DataFrame:
    """Country shapes with the listed snapshot fields of one day (nulls on a miss)."""
    snap = snapshot_on(reports, day)
    return lookup_fields(country_shapes(shapes), snap, "name", "country", list(fields))


def log_scaled_regions(shapes: Shapes, reports: DataFrame, day: str = MAP_DAY,
                       offset: float = 0.1) -> DataFrame:
    """Active cases per country shape and their position on a log scale.

    The scale's extent is the least and greatest positive offset count in
    the output, taken as scalar subqueries so no row is crossed with another.
    """
    j = with_day_figures(shapes, reports, day, ["active"]).withColumn(
        "active_cases", log_offset("active", offset))
    extent = j.filter(F.col("active_cases") > 0).agg(F.struct(
        F.min("active_cases").alias("lo"), F.max("active_cases").alias("hi"))).scalar()
    lo, hi = extent["lo"], extent["hi"]
    return j.select("doc_id", "feature_index", "name", "active", "active_cases",
                    log_position("active_cases", lo, hi).alias("log_position"))


def threshold_regions(shapes: Shapes, reports: DataFrame, day: str = MAP_DAY,
                      cuts=ACTIVE_CASE_CUTS, colours=CASE_CLASS_COLOURS) -> DataFrame:
    """Active-case class and colour per country shape, or a no-data note."""
    j = with_day_figures(shapes, reports, day, ["active"])
    idx, colour = threshold_class("active", cuts, colours)
    return j.select("doc_id", "feature_index", "name", "active", idx.alias("class_index"),
                    colour.alias("colour"),
                    F.when(F.col("active").isNull(), concat_note("name")).alias("note"))


def per_capita_regions(shapes: Shapes, reports: DataFrame, day: str = MAP_DAY,
                       cuts=PER_CAPITA_CUTS, colours=CASE_CLASS_COLOURS,
                       per: float = 10000.0) -> DataFrame:
    """Confirmed cases per 10,000 people per country shape, classed, or a note."""
    j = with_day_figures(shapes, reports, day, ["active", "confirmed", "population"])
    j = j.withColumn("rate", rate_per("confirmed", "population", per))
    idx, colour = threshold_class("rate", cuts, colours)
    return j.select("doc_id", "feature_index", "name", "active", "confirmed", "population",
                    "rate", idx.alias("class_index"), colour.alias("colour"),
                    fixed_decimals("rate").alias("rate_text"),
                    F.when(F.col("rate").isNull(), concat_note("name")).alias("note"))


def featured_by_prefix(prefix: str) -> Column:
    return F.col("name").startswith(prefix)


def labelled_regions(shapes: Shapes, reports: DataFrame, gazetteer: DataFrame,
                     featured: Column | Iterable[str] | None = None,
                     day: str = MAP_DAY) -> DataFrame:
    """Per-capita rows with a gazetteer label position and a visibility flag.

    ``featured`` is a list of names or a predicate on ``name``; by default,
    every name that starts with 'Republic of '. Duplicate gazetteer names
    resolve to the smallest country code.
    """
    pc = per_capita_regions(shapes, reports, day)
    j = _lookup_smallest_code(pc, gazetteer)
    if featured is None:
        flag = featured_by_prefix("Republic of ")
    elif isinstance(featured, Column):
        flag = featured
    else:
        flag = F.col("name").isin(list(featured))
    return j.select("doc_id", "feature_index", "name", "rate", "class_index", "colour",
                    "note", "latitude", "longitude",
                    F.when(F.coalesce(flag, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
                    .alias("label_visible"))


def _lookup_smallest_code(left: DataFrame, gazetteer: DataFrame) -> DataFrame:
    g = (gazetteer.filter(F.col("name").isNotNull()).groupBy("name")
                  .agg(F.min(F.struct("country", "latitude", "longitude")).alias("_g"))
                  .select(F.col("name").alias("_gname"), F.col("_g.latitude").alias("latitude"),
                          F.col("_g.longitude").alias("longitude")))
    return left.join(g, left["name"] == g["_gname"], "left").drop("_gname")


def world_missing_regions(shapes: Shapes, reports: DataFrame, day: str = MAP_DAY
                          ) -> DataFrame:
    """Shapes without the day's active count, and reporting countries without a shape."""
    names = country_shapes(shapes).select("name").filter(F.col("name").isNotNull()).distinct()
    snap = snapshot_on(reports, day)
    with_active = snap.filter(F.col("active").isNotNull()).select(F.col("country").alias("name"))
    no_data = names.join(with_active, "name", "left_anti")
    no_shape = snap.select(F.col("country").alias("name")).join(names, "name", "left_anti")
    return (no_data.select(F.lit("no_data").alias("side"), "name")
            .unionByName(no_shape.select(F.lit("no_shape").alias("side"), "name")).distinct())


def equal_earth_bounds(vertices: DataFrame) -> tuple[Column, Column, Column, Column]:
    """Bounds of the Equal Earth projection of a table of points (``lon``, ``lat``).

    Ring vertices and the unordered points of the arcs the shapes use hold
    the same coordinates, so the cheaper one serves.

    One scalar subquery computes all four bounds; Spark runs it once and
    inlines the result, so no row is crossed with another.
    """
    u, v = equal_earth_uv("lon", "lat")
    bounds = vertices.select(u.alias("u"), v.alias("v")).agg(F.struct(
        F.min("u").alias("umin"), F.max("u").alias("umax"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"))).scalar()
    return bounds["umin"], bounds["umax"], bounds["vmin"], bounds["vmax"]


def world_boundary_vertices(shapes: Shapes, view: tuple[float, float] = WORLD_VIEW,
                            bounds: tuple[Column, Column, Column, Column] | None = None
                            ) -> DataFrame:
    """Ordered ring vertices of every country, Equal Earth fitted to the view.

    ``bounds`` lets several layers share one fit; by default the fit is taken
    over all output vertices.
    """
    v = shapes.ring_vertices()
    names = shapes.named(COUNTRY_NAME_PROPERTY, "name")
    j = v.join(names, list(geo.FEATURE_KEY))
    umin, umax, vmin, vmax = bounds if bounds is not None else equal_earth_bounds(
        shapes.feature_points())
    u, vv = equal_earth_uv("lon", "lat")
    x, y = fit_to_view(u, vv, umin, umax, vmin, vmax, *view)
    return j.select("doc_id", "feature_index", "name", "polygon", "ring", "pos", "lon", "lat",
                    x.alias("x"), y.alias("y"))


def country_label_points(shapes: Shapes, gazetteer: DataFrame,
                         view: tuple[float, float] = WORLD_VIEW) -> DataFrame:
    """Gazetteer points under the fit of the country vertices (not of the points)."""
    umin, umax, vmin, vmax = equal_earth_bounds(shapes.feature_points())
    u, v = equal_earth_uv("longitude", "latitude")
    x, y = fit_to_view(u, v, umin, umax, vmin, vmax, *view)
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return gazetteer.select("country", "name", "latitude", "longitude",
                            F.when(ok, x).alias("x"), F.when(ok, y).alias("y"))


NON_ASCII = r"[^\x00-\x7F]"


def accent_repair_candidates(shapes: Shapes, gazetteer: DataFrame) -> DataFrame:
    """Gazetteer names with '?' matched to the shape names they most likely stand for.

    Both sides get a key with every non-ASCII letter replaced by '?'; a true
    match always has equal keys, so candidates meet by an equi-join and are
    then checked letter by letter.
    """
    damaged = gazetteer.filter(F.col("name").contains("?")).select(
        "country", F.col("name").alias("gazetteer_name"))
    names = (country_shapes(shapes).select(F.col("name").alias("shape_name"))
             .filter(F.col("shape_name").isNotNull()).distinct())
    a = damaged.withColumn("_k", F.regexp_replace("gazetteer_name", NON_ASCII, "?"))
    b = names.withColumn("_k", F.regexp_replace("shape_name", NON_ASCII, "?"))
    j = a.join(b, "_k")
    same = F.expr(
        "length(gazetteer_name) = length(shape_name) AND aggregate("
        "zip_with(split(gazetteer_name, ''), split(shape_name, ''), "
        "(g, s) -> CASE WHEN g = '?' THEN s RLIKE '[^\\\\x00-\\\\x7F]' ELSE g = s END), "
        "true, (acc, ok) -> acc AND coalesce(ok, false))")
    return j.filter(same).select("country", "gazetteer_name", "shape_name")


def case_daily_changes(snapshot: DataFrame) -> DataFrame:
    """New cases and deaths since each country's previous report.

    The window is per country over its days, so its size is bounded by the
    calendar, not by the volume of reports.
    """
    w = Window.partitionBy("country").orderBy("report_date")
    prev_day = F.lag("report_date").over(w)
    return snapshot.select(
        "country", "report_date",
        F.datediff("report_date", prev_day).cast("int").alias("days_since_previous"),
        (F.col("confirmed") - F.lag("confirmed").over(w)).alias("new_confirmed"),
        (F.col("deaths") - F.lag("deaths").over(w)).alias("new_deaths"))


def case_rate_history(snapshot: DataFrame, cuts=PER_CAPITA_CUTS, colours=CASE_CLASS_COLOURS,
                      per: float = 10000.0) -> DataFrame:
    """Per-capita rate and class for every country and day."""
    rate = rate_per("confirmed", "population", per)
    s = snapshot.select("country", "report_date", rate.alias("rate"))
    idx, colour = threshold_class("rate", cuts, colours)
    return s.select("country", "report_date", "rate", idx.alias("class_index"),
                    colour.alias("colour"))


def case_weekly_rates(snapshot: DataFrame, days: int = 7, per: float = 100000.0) -> DataFrame:
    """New confirmed cases over the last ``days`` days per ``per`` people, per country and day.

    The baseline is the country's latest report dated ``days`` to twice ``days``
    days earlier: an older one would count a longer time as one week. The window
    is per country, so its size is bounded by the calendar. Null without a
    baseline or a population.
    """
    day_no = F.datediff(F.col("report_date"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("country").orderBy(day_no)
               .rangeBetween(-2 * days, -days))
    base = snapshot.select("country", "report_date", "confirmed", "population",
                           F.last("confirmed", ignorenulls=True).over(w).alias("_base"))
    new = F.col("confirmed") - F.col("_base")
    return base.select("country", "report_date", new.alias("new_confirmed"),
                       (F.try_divide(new.cast("double"), F.col("population").cast("double"))
                        * F.lit(per)).alias("rate"))


def world_map_layers(shapes: Shapes, reports: DataFrame, gazetteer: DataFrame,
                     day: str = MAP_DAY, view: tuple[float, float] = WORLD_VIEW
                     ) -> dict[str, DataFrame]:
    """All data layers of the fullest world map page under one fitted projection.

    ``no_data``: shapes with the no-data note; ``classes``: shapes with a
    per-capita class; ``rings``: fitted ring vertices; ``labels``: visible
    labels placed with the same fit.
    """
    labelled = labelled_regions(shapes, reports, gazetteer, day=day)
    bounds = equal_earth_bounds(shapes.feature_points())
    rings = world_boundary_vertices(shapes, view, bounds)
    umin, umax, vmin, vmax = bounds
    u, v = equal_earth_uv("longitude", "latitude")
    x, y = fit_to_view(u, v, umin, umax, vmin, vmax, *view)
    labels = labelled.filter((F.col("label_visible") == 1) & F.col("latitude").isNotNull()
                             & F.col("longitude").isNotNull()).select(
        "doc_id", "feature_index", "name", "latitude", "longitude", x.alias("x"), y.alias("y"))
    return {
        "no_data": labelled.filter(F.col("note").isNotNull()).select(
            "doc_id", "feature_index", "name", "note"),
        "classes": labelled.filter(F.col("class_index").isNotNull()).select(
            "doc_id", "feature_index", "name", "rate", "class_index", "colour"),
        "rings": rings,
        "labels": labels,
    }


def stack_world_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """The world map layers as one long table with a ``layer`` column."""
    def row(layer, df, **cols):
        spec = [("doc_id", "bigint"), ("feature_index", "int"), ("polygon", "int"),
                ("ring", "int"), ("pos", "int"), ("text", "string"), ("value", "double"),
                ("class_index", "int"), ("colour", "string"), ("x", "double"), ("y", "double")]
        return df.select(F.lit(layer).alias("layer"), *[
            (cols.get(n, F.lit(None))).cast(t).alias(n) for n, t in spec])
    c = F.col
    return (row("no_data", layers["no_data"], doc_id=c("doc_id"),
                feature_index=c("feature_index"), text=c("note"))
            .unionByName(row("classes", layers["classes"], doc_id=c("doc_id"),
                             feature_index=c("feature_index"), text=c("name"),
                             value=c("rate"), class_index=c("class_index"),
                             colour=c("colour")))
            .unionByName(row("rings", layers["rings"], doc_id=c("doc_id"),
                             feature_index=c("feature_index"), polygon=c("polygon"),
                             ring=c("ring"), pos=c("pos"), text=c("name"), x=c("x"),
                             y=c("y")))
            .unionByName(row("labels", layers["labels"], doc_id=c("doc_id"),
                             feature_index=c("feature_index"), text=c("name"), x=c("x"),
                             y=c("y"))))


# ---------------------------------------------------------------- from tables

def _world_inputs(spark: SparkSession, tables_dir: str, reused: bool = False):
    t = Tables(spark, tables_dir)
    return t, Shapes(t.boundary_docs, COUNTRY_OBJECT, reused)


def log_scaled_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir)
    return log_scaled_regions(s, t.case_reports)


def threshold_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir)
    return threshold_regions(s, t.case_reports)


def per_capita_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir)
    return per_capita_regions(s, t.case_reports)


def labelled_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir)
    return labelled_regions(s, t.case_reports, t.gazetteer)


def world_missing_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir)
    return world_missing_regions(s, t.case_reports)


def world_boundary_vertices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, s = _world_inputs(spark, tables_dir, reused=True)
    return world_boundary_vertices(s)


def country_label_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir, reused=True)
    return country_label_points(s, t.gazetteer)


def accent_repair_candidates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir)
    return accent_repair_candidates(s, t.gazetteer)


def case_daily_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_daily_changes(case_snapshot(Tables(spark, tables_dir).case_reports))


def case_rate_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_rate_history(case_snapshot(Tables(spark, tables_dir).case_reports))


def case_weekly_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_weekly_rates(case_snapshot(Tables(spark, tables_dir).case_reports))


def world_map_layers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _world_inputs(spark, tables_dir, reused=True)
    return stack_world_layers(world_map_layers(s, t.case_reports, t.gazetteer))


# ---------------------------------------------------------------- DuckDB statements

CASE_DAILY_CHANGES_SQL = f"""
SELECT country, report_date,
       CAST(report_date - lag(report_date) OVER w AS INTEGER) AS days_since_previous,
       confirmed - lag(confirmed) OVER w AS new_confirmed,
       deaths - lag(deaths) OVER w AS new_deaths
FROM ({CASE_SNAPSHOT_SQL})
WINDOW w AS (PARTITION BY country ORDER BY report_date)
"""

CASE_RATE_HISTORY_SQL = f"""
SELECT country, report_date, rate,
       CASE WHEN rate IS NULL THEN NULL
            ELSE CAST((rate >= 1) AS INT) + CAST((rate >= 10) AS INT) + CAST((rate >= 100) AS INT)
       END AS class_index,
       CASE WHEN rate IS NULL THEN NULL WHEN rate < 1 THEN '#fdbe85' WHEN rate < 10 THEN '#fd8d3c'
            WHEN rate < 100 THEN '#e6550d' ELSE '#a63603' END AS colour
FROM (SELECT country, report_date, confirmed / nullif(population, 0) * 10000.0 AS rate
      FROM ({CASE_SNAPSHOT_SQL}))
"""
