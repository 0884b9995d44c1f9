"""Groups of bordering states with high or low rates, and how likely chance would make them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.plans.new_boundaries import rated_states
from regionstats.plans.shapes import Shapes
from regionstats.plans.state_map import STATE_OBJECT, resolved_shapes
from regionstats.session import Workspace
from regionstats.sources.tables import Tables

#: Draws for each shape: the chance found is within 0.015 of the true one in all but 1 of 10,000 shapes.
DRAWS = 20_000
#: Rates to draw from. Of more shapes than these, a random choice stands for all, which moves chances by less than 0.005.
POOL = 100_000
EQUAL = 1e-9


def drawn_means(rates: np.ndarray, count: int, draws: int, seed: int) -> np.ndarray:
    """Means of ``count`` rates drawn without replacement, ``draws`` times; every choice is equally likely."""
    rng = np.random.default_rng(seed)
    chosen = np.empty((draws, count), dtype=np.int64)
    for k, last in enumerate(range(len(rates) - count, len(rates))):
        place = rng.integers(0, last + 1, draws)
        taken = (chosen[:, :k] == place[:, None]).any(axis=1)
        chosen[:, k] = np.where(taken, last, place)
    return rates[chosen].mean(axis=1)


def rate_clusters(shapes: Shapes, aliases: DataFrame, figures: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``(doc_id, feature_index, state, own, around, kind, p)`` of every shape with a rate and a neighbour with one.

    ``own`` and ``around`` are the shape's rate and its neighbours' mean rate above the mean of all shapes; ``kind`` is
    ``high`` or ``low`` where both point the same way, else ``mixed``. ``p`` is the chance that as many other shapes, drawn at
    random, are as far from the mean on the same side. Draws depend on the shape alone, so a re-run gives the same.
    """
    spark = figures.sparkSession
    rated = resolved_shapes(shapes, aliases).join(figures.select("state", "rate"), "state")
    key = F.xxhash64("doc_id", "feature_index")
    rated = Workspace(spark, "rate_clusters").save(
        rated.select("doc_id", "feature_index", "state", "rate", key.alias("key")), "rated")
    pairs = shapes.adjacency().select("doc_id", "feature_a", "feature_b")
    pairs = pairs.unionByName(pairs.select("doc_id", F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b")))
    others = rated.select("doc_id", F.col("feature_index").alias("feature_b"), F.col("rate").alias("other"))
    around = pairs.join(others, ["doc_id", "feature_b"]).groupBy("doc_id", F.col("feature_a").alias("feature_index")).agg(
        F.avg("other").alias("mean"), F.count("*").alias("count"))
    middle = rated.agg(F.avg("rate")).first()[0] or 0.0
    pool = rated.select("key", "rate").orderBy("key").limit(POOL).collect()
    shared = spark.sparkContext.broadcast((np.array([r.key for r in pool], np.int64), np.array([r.rate for r in pool], float)))

    def chance(key: pa.Array, mean: pa.Array, count: pa.Array) -> pa.Array:
        keys, rates = shared.value
        out = []
        for own, value, n in zip(key.to_pylist(), mean.to_pylist(), count.to_pylist(), strict=True):
            if abs(value - middle) <= EQUAL:
                out.append(1.0)
                continue
            means = drawn_means(rates[keys != own], n, draws, own & 0xFFFFFFFF)
            out.append(float(np.mean(means >= value - EQUAL if value > middle else means <= value + EQUAL)))
        return pa.array(out, pa.float64())

    own, near = F.col("rate") - middle, F.col("mean") - middle
    kind = F.when((own > 0) & (near > 0), "high").when((own < 0) & (near < 0), "low").otherwise("mixed")
    return rated.join(around, ["doc_id", "feature_index"]).select(
        "doc_id", "feature_index", "state", own.alias("own"), near.alias("around"), kind.alias("kind"),
        F.arrow_udf(chance, "double")("key", "mean", "count").alias("p"))


def rate_clusters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    shapes = Shapes(t.boundary_docs, STATE_OBJECT, reused=True)
    return rate_clusters(shapes, t.name_aliases, rated_states(t.offence_counts, t.population_counts))
