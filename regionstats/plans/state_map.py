"""The state map: shapes with resolved names, rates, bands, labels and rings.

State shapes (object ``adm1``) carry a boundary spelling in ``NAME_1``. The
alias table rewrites it to the statistics spelling; names then match
exactly, with nothing trimmed or case-folded. The rate table is joined by
that resolved name, so a shape without a rate keeps its row with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.functions.classify import CRIME_BAND_COLOURS, CRIME_BAND_LABELS
from regionstats.functions.names import loose_key
from regionstats.functions.numbers import fixed_decimals, thousands
from regionstats.functions.projections import STATE_MAP_PROJECTION, Mercator
from regionstats.operators import geometry as geo
from regionstats.operators.graph import connected_components
from regionstats.operators.lookups import lookup_fields
from regionstats.plans.rates import DEFAULT, RateSpec, crime_band, regional_rates, state_people
from regionstats.plans.shapes import Shapes
from regionstats.session import Workspace
from regionstats.sources.tables import Tables

STATE_OBJECT = "adm1"
STATE_NAME_PROPERTY = "NAME_1"


def known_states(offences: DataFrame) -> DataFrame:
    """Distinct non-null states of the offence table (partial-aggregated)."""
    return offences.select("state").filter(F.col("state").isNotNull()).distinct()


def name_resolution(shapes: Shapes, aliases: DataFrame, offences: DataFrame) -> DataFrame:
    """Each state shape's name rewritten through the alias table, and how."""
    f = shapes.features.select("doc_id", "feature_index",
                               F.col("properties")[STATE_NAME_PROPERTY].alias("name_1"))
    r = lookup_fields(f, aliases, "name_1", "alias", ["name"], prefix="alias_")
    facts = known_states(offences).select(F.col("state").alias("_fs"), F.lit(True).alias("_hf"))
    r = r.select("doc_id", "feature_index", "name_1",
                 F.coalesce(F.col("alias_name"), F.col("name_1")).alias("state"),
                 F.when(F.col("alias_name").isNotNull(), F.lit("alias"))
                  .otherwise(F.lit("as_is")).alias("resolved_by"))
    j = r.join(facts, r["state"] == facts["_fs"], "left")
    return j.select("doc_id", "feature_index", "name_1", "state", "resolved_by",
                    F.coalesce(F.col("_hf"), F.lit(False)).alias("has_facts"))


def resolved_shapes(shapes: Shapes, aliases: DataFrame) -> DataFrame:
    """``(doc_id, feature_index, name_1, state)`` for every state shape."""
    f = shapes.features.select("doc_id", "feature_index",
                               F.col("properties")[STATE_NAME_PROPERTY].alias("name_1"))
    r = lookup_fields(f, aliases, "name_1", "alias", ["name"], prefix="alias_")
    return r.select("doc_id", "feature_index", "name_1",
                    F.coalesce(F.col("alias_name"), F.col("name_1")).alias("state"))


def banded_regions(shapes: Shapes, aliases: DataFrame, rates: DataFrame) -> DataFrame:
    """Every state shape with its rate, band, colour and display texts."""
    r = resolved_shapes(shapes, aliases)
    j = lookup_fields(r, rates, "state", "state",
                      ["total_crimes", "crimes_per_10k_population"])
    _, label, colour = crime_band("crimes_per_10k_population")
    return j.select("doc_id", "feature_index", "name_1", "state", "total_crimes",
                    "crimes_per_10k_population", label.alias("crime_band"),
                    colour.alias("band_colour"),
                    fixed_decimals("crimes_per_10k_population").alias("rate_text"),
                    thousands("total_crimes").alias("total_text"))


def band_counts(banded: DataFrame) -> DataFrame:
    """Shapes per band in legend order, plus shapes without a band: five rows."""
    entries = [*zip(CRIME_BAND_LABELS, CRIME_BAND_COLOURS, strict=True), (None, None)]
    legend = banded.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("band_order"), F.lit(label).cast("string").alias("crime_band"),
                 F.lit(colour).cast("string").alias("band_colour"))
        for i, (label, colour) in enumerate(entries)])))
    counts = banded.groupBy(F.col("crime_band").alias("_band")).agg(
        F.count(F.lit(1)).alias("n_shapes"))
    j = legend.join(counts, legend["crime_band"].eqNullSafe(counts["_band"]), "left")
    return j.select("band_order", "crime_band", "band_colour",
                    F.coalesce(F.col("n_shapes"), F.lit(0)).cast("long").alias("n_shapes"))


def missing_regions(banded: DataFrame, rates: DataFrame) -> DataFrame:
    """Shapes without a rate (``no_data``) and rated states without a shape (``no_shape``)."""
    names = banded.select("state").filter(F.col("state").isNotNull()).distinct()
    rated = rates.filter(F.col("crimes_per_10k_population").isNotNull()).select("state")
    no_data = names.join(rated, "state", "left_anti")
    no_shape = rates.select("state").join(names, "state", "left_anti")
    return (no_data.select(F.lit("no_data").alias("side"), "state")
            .unionByName(no_shape.select(F.lit("no_shape").alias("side"), "state")))


def state_label_points(labels: DataFrame, projection: Mercator = STATE_MAP_PROJECTION
                       ) -> DataFrame:
    """Label rows with their Mercator screen position; repeats kept."""
    x, y = projection.xy("longitude", "latitude")
    return labels.select(F.col("state").alias("text"), "latitude", "longitude",
                         x.alias("x"), y.alias("y"))


def state_boundary_vertices(shapes: Shapes, projection: Mercator = STATE_MAP_PROJECTION
                            ) -> DataFrame:
    """Ordered ring vertices of every state shape, with screen coordinates."""
    v = shapes.ring_vertices()
    names = shapes.named(STATE_NAME_PROPERTY, "name_1")
    j = v.join(names, list(geo.FEATURE_KEY))
    x, y = projection.xy("lon", "lat")
    return j.select("doc_id", "feature_index", "name_1", "polygon", "ring", "pos", "lon",
                    "lat", x.alias("x"), y.alias("y"))


def label_gaps(resolved: DataFrame, labels: DataFrame) -> DataFrame:
    """Shapes without a usable label, and labels that name no shape."""
    shape_states = resolved.select("state").filter(F.col("state").isNotNull()).distinct()
    usable = labels.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           ).select("state")
    no_label = shape_states.join(usable, "state", "left_anti")
    no_shape = labels.select("state").distinct().join(shape_states, "state", "left_anti")
    return (no_label.select(F.lit("shape_without_label").alias("kind"), F.col("state").alias("name"))
            .unionByName(no_shape.select(F.lit("label_without_shape").alias("kind"),
                                         F.col("state").alias("name"))))


def label_positions_with_fallback(shapes: Shapes, aliases: DataFrame, labels: DataFrame,
                                  projection: Mercator = STATE_MAP_PROJECTION) -> DataFrame:
    """One label position per shape with a ring: its anchor, else its centroid."""
    resolved = resolved_shapes(shapes, aliases)
    cent = shapes.centroids().drop("object_name")
    anchors = (labels.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                     .groupBy("state")
                     .agg(F.min(F.struct("latitude", "longitude")).alias("_a")))
    j = (cent.join(resolved, ["doc_id", "feature_index"])
             .join(anchors, "state", "left"))
    has = F.col("_a").isNotNull()
    lon = F.when(has, F.col("_a.longitude")).otherwise(F.col("centroid_lon"))
    lat = F.when(has, F.col("_a.latitude")).otherwise(F.col("centroid_lat"))
    j = j.select("doc_id", "feature_index", "state",
                 F.when(has, F.lit("anchor")).otherwise(F.lit("centroid")).alias("source"),
                 lon.alias("lon"), lat.alias("lat"))
    x, y = projection.xy("lon", "lat")
    return j.select("*", x.alias("x"), y.alias("y"))


def anchor_inside_feature(shapes: Shapes, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Whether each label anchor lies inside the shape(s) of the state it names."""
    resolved = resolved_shapes(shapes, aliases)
    # Repeated labels are counted, tested once and then repeated again.
    lab = labels.groupBy("state", "latitude", "longitude").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    pairs = lab.join(resolved.select("doc_id", "feature_index", "state"), "state")
    point = F.struct("state", F.coalesce(F.to_json(F.struct("latitude", "longitude")), F.lit("")).alias("at"),
                     "doc_id", "feature_index")
    pairs = pairs.select(point.alias("_pid"), "state", "latitude", "longitude", "doc_id",
                         F.lit(STATE_OBJECT).alias("object_name"), "feature_index", "_times")
    inside = geo.point_in_features(pairs, shapes.ring_segments(), "_pid")
    pairs = pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
    has_xy = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # A shape without rings contains no point.
    return pairs.join(inside, "_pid").select(
        "state", "latitude", "longitude", "doc_id", "feature_index",
        F.when(has_xy, F.coalesce(F.col("inside"), F.lit(False))).alias("inside"))


def neighbour_rate_outliers(shapes: Shapes, banded: DataFrame, low: float = 0.5,
                            high: float = 2.0) -> DataFrame:
    """Each rated shape against the plain mean rate of its rated neighbours."""
    rate = banded.filter(F.col("crimes_per_10k_population").isNotNull()).select(
        "doc_id", "feature_index", "state", F.col("crimes_per_10k_population").alias("rate"))
    adj = shapes.adjacency().select("doc_id", "feature_a", "feature_b")
    both = adj.unionByName(adj.select("doc_id", F.col("feature_b").alias("feature_a"),
                                      F.col("feature_a").alias("feature_b")))
    nb = both.join(rate.select("doc_id", F.col("feature_index").alias("feature_b"),
                               F.col("rate").alias("_nrate")), ["doc_id", "feature_b"])
    stats = nb.groupBy("doc_id", F.col("feature_a").alias("feature_index")).agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbours"),
        F.avg("_nrate").alias("neighbour_mean"))
    j = rate.join(stats, ["doc_id", "feature_index"])
    ratio = F.try_divide(F.col("rate"), F.col("neighbour_mean"))
    return j.select("doc_id", "feature_index", "state", "rate", "n_neighbours",
                    "neighbour_mean", ratio.alias("ratio"),
                    F.when(ratio.isNotNull(), (ratio > high) | (ratio < low)).alias("outlier"))


def population_density(shapes: Shapes, aliases: DataFrame, population: DataFrame,
                       spec: RateSpec = DEFAULT) -> DataFrame:
    """People per square kilometre of every state shape in the rate year."""
    areas = shapes.areas().select("doc_id", "feature_index", "area_km2")
    resolved = resolved_shapes(shapes, aliases).select("doc_id", "feature_index", "state")
    people = state_people(population, spec.year, spec)
    j = areas.join(resolved, ["doc_id", "feature_index"]).join(people, "state", "left")
    return j.select("doc_id", "feature_index", "state", "people", "area_km2",
                    F.try_divide(F.col("people"), F.col("area_km2")).alias("density"))


def no_data_clusters(shapes: Shapes, banded: DataFrame) -> DataFrame:
    """Connected clusters of bordering shapes that have no rate."""
    nodes = banded.filter(F.col("crimes_per_10k_population").isNull()).select(
        F.struct("doc_id", "feature_index").alias("id"))
    adj = shapes.adjacency()
    edges = adj.select(F.struct("doc_id", F.col("feature_a").alias("feature_index")).alias("src"),
                       F.struct("doc_id", F.col("feature_b").alias("feature_index")).alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    j = comp.join(sizes, "component")
    return j.select(F.col("id.doc_id").alias("doc_id"),
                    F.col("id.feature_index").alias("feature_index"),
                    F.col("component.doc_id").alias("cluster_doc_id"),
                    F.col("component.feature_index").alias("cluster_index"),
                    F.col("cluster_size").cast("long"))


def alias_coverage(shapes: Shapes, aliases: DataFrame, offences: DataFrame,
                   population: DataFrame) -> DataFrame:
    """Shape names nothing resolves, aliases no shape uses, aliases to unknown states."""
    names = (shapes.features.select(F.col("properties")[STATE_NAME_PROPERTY].alias("name"))
             .filter(F.col("name").isNotNull()).distinct())
    known = known_states(offences).unionByName(
        population.select("state").filter(F.col("state").isNotNull())).distinct()
    alias_names = aliases.select(F.col("alias").alias("name"))
    unresolved = (names.join(alias_names, "name", "left_anti")
                       .join(known.withColumnRenamed("state", "name"), "name", "left_anti"))
    unused = alias_names.join(names, "name", "left_anti")
    unknown_target = (aliases.join(known.withColumnRenamed("state", "name"), "name", "left_anti")
                             .select(F.col("alias").alias("name")))
    return (unresolved.select(F.lit("unresolved_shape").alias("kind"), "name")
            .unionByName(unused.select(F.lit("alias_unused").alias("kind"), "name"))
            .unionByName(unknown_target.select(F.lit("alias_target_unknown").alias("kind"),
                                               "name")).distinct())


def name_near_matches(shapes: Shapes, aliases: DataFrame, offences: DataFrame,
                      spec: RateSpec = DEFAULT) -> DataFrame:
    """Unmatched shape names and unmatched states whose loose keys agree.

    Candidates meet by an equi-join on the loose key, never by comparing all pairs.
    """
    resolved = resolved_shapes(shapes, aliases).filter(F.col("state").isNotNull())
    states = Workspace(offences.sparkSession, "near_matches").save(known_states(offences), "states")
    shapes_unmatched = resolved.join(states, "state", "left_anti")
    states_unmatched = (states.filter(F.col("state") != F.lit(spec.national))
                        .join(resolved.select("state"), "state", "left_anti"))
    a = shapes_unmatched.select("name_1", loose_key("state").alias("_k"))
    b = states_unmatched.select("state", loose_key("state").alias("_k"))
    return a.join(b, "_k").select("name_1", "state").distinct()


def state_map_layers(shapes: Shapes, aliases: DataFrame, offences: DataFrame,
                     population: DataFrame, labels: DataFrame,
                     projection: Mercator = STATE_MAP_PROJECTION) -> dict[str, DataFrame]:
    """All data layers of the state map under one projection.

    ``shapes``: banded shape rows; ``rings``: projected ring vertices;
    ``labels``: projected label anchors; ``legend``: shapes per band.
    """
    rates = regional_rates(offences, population)
    banded = banded_regions(shapes, aliases, rates)
    return {
        "shapes": banded,
        "rings": state_boundary_vertices(shapes, projection),
        "labels": state_label_points(labels, projection),
        "legend": band_counts(banded),
    }


LAYER_COLUMNS = ("layer string, doc_id bigint, feature_index int, polygon int, ring int, "
                 "pos int, text string, value double, class_label string, colour string, "
                 "x double, y double")


def stack_state_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """The state map layers as one long table with a ``layer`` column."""
    def row(layer, **cols):
        names = [c.split()[0] for c in LAYER_COLUMNS.split(", ")]
        types = dict(c.split() for c in LAYER_COLUMNS.split(", "))
        return [F.lit(layer).alias("layer")] + [
            (cols[n] if n in cols else F.lit(None)).cast(types[n]).alias(n)
            for n in names[1:]]
    s = layers["shapes"].select(*row("shapes", doc_id=F.col("doc_id"),
                                     feature_index=F.col("feature_index"),
                                     text=F.col("state"),
                                     value=F.col("crimes_per_10k_population"),
                                     class_label=F.col("crime_band"),
                                     colour=F.col("band_colour")))
    r = layers["rings"].select(*row("rings", doc_id=F.col("doc_id"),
                                    feature_index=F.col("feature_index"),
                                    polygon=F.col("polygon"), ring=F.col("ring"),
                                    pos=F.col("pos"), text=F.col("name_1"), x=F.col("x"),
                                    y=F.col("y")))
    lab = layers["labels"].select(*row("labels", text=F.col("text"), x=F.col("x"),
                                       y=F.col("y")))
    leg = layers["legend"].select(*row("legend", pos=F.col("band_order"),
                                       text=F.col("crime_band"), value=F.col("n_shapes"),
                                       class_label=F.col("crime_band"),
                                       colour=F.col("band_colour")))
    return s.unionByName(r).unionByName(lab).unionByName(leg)


def write_layers(layers: dict[str, DataFrame], path: str) -> None:
    """Write each layer as its own Parquet folder under ``path``, replacing old output."""
    for name, df in layers.items():
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


# ---------------------------------------------------------------- from tables

def _state_inputs(spark: SparkSession, tables_dir: str, reused: bool = False):
    t = Tables(spark, tables_dir)
    return t, Shapes(t.boundary_docs, STATE_OBJECT, reused)


def _banded(t: Tables, shapes: Shapes) -> DataFrame:
    rates = regional_rates(t.offence_counts, t.population_counts)
    return banded_regions(shapes, t.name_aliases, rates)


def name_resolution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    return name_resolution(s, t.name_aliases, t.offence_counts)


def banded_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    return _banded(t, s)


def band_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    return band_counts(_banded(t, s))


def missing_regions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    rates = Workspace(spark, "missing_regions").save(regional_rates(t.offence_counts, t.population_counts), "rates")
    return missing_regions(banded_regions(s, t.name_aliases, rates), rates)


def state_label_points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_label_points(Tables(spark, tables_dir).label_anchors)


def state_boundary_vertices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, s = _state_inputs(spark, tables_dir, reused=True)
    return state_boundary_vertices(s)


def label_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    return label_gaps(resolved_shapes(s, t.name_aliases), t.label_anchors)


def label_positions_with_fallback_from_tables(spark: SparkSession, tables_dir: str
                                              ) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir, reused=True)
    return label_positions_with_fallback(s, t.name_aliases, t.label_anchors)


def anchor_inside_feature_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir, reused=True)
    return anchor_inside_feature(s, t.name_aliases, t.label_anchors)


def neighbour_rate_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir, reused=True)
    return neighbour_rate_outliers(s, _banded(t, s))


def population_density_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir, reused=True)
    return population_density(s, t.name_aliases, t.population_counts)


def no_data_clusters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir, reused=True)
    return no_data_clusters(s, _banded(t, s))


def alias_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    return alias_coverage(s, t.name_aliases, t.offence_counts, t.population_counts)


def name_near_matches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir)
    return name_near_matches(s, t.name_aliases, t.offence_counts)


def state_map_layers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, s = _state_inputs(spark, tables_dir, reused=True)
    return stack_state_layers(state_map_layers(s, t.name_aliases, t.offence_counts,
                                               t.population_counts, t.label_anchors))
