"""Mixing of text sources to target weights by temperature.

The weight of a source is its share of all tokens, raised to an exponent between
0 (all sources alike) and 1 (as they are), and normalised. The exponent is the
smallest one that keeps to a limit of repetitions, or the largest one that
reaches a target entropy; it is found by bisection.

The budget is the least total with which every source is read at least once, so
no text is lost: the largest source, for its weight, is read once, others more
often. Whole readings are permutations of the source. The last, partial one takes
documents in a random order until the source's budget is met. All readings are
spread over blocks of tokens, so that each block has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.llm.tables import documents
from regionstats.session import Workspace

REPETITIONS = 2.0
BLOCK_TOKENS = 1_000_000
BUCKETS = 256
#: Exponents tried in one pass over the sources, and passes; the exponent is exact to 16**-6.
STEPS, PASSES = 16, 6


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _exponent(sources: DataFrame, repetitions: float, entropy: float | None) -> float:
    """Bisect the exponent over the token counts of the sources."""
    most = sources.agg(F.max("tokens").alias("most")).first().most
    scaled = sources.select((F.col("tokens") / F.lit(most)).alias("p"))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        sums = []
        for x in tried:
            part = F.pow("p", F.lit(x))
            sums.append(F.struct(F.max(F.pow("p", F.lit(x - 1))).alias("most"), F.sum(part).alias("total"),
                                 F.sum(part * F.log(part)).alias("logs")))
        found = scaled.agg(F.array(*sums).alias("s")).first().s
        if found[0].total is None:
            return 1.0
        if entropy is None:
            fits = [s.most <= repetitions + 1e-9 for s in found]
            at = fits.index(True) if True in fits else STEPS
            low, high = tried[max(at - 1, 0)], tried[at]
        else:
            fits = [math.log(s.total) - s.logs / s.total >= entropy - 1e-9 for s in found]
            at = STEPS - fits[::-1].index(True) if True in fits else 0
            low, high = tried[at], tried[min(at + 1, STEPS)]
        if low == high:
            break
    return high if entropy is None else low


def mix_sources(docs: DataFrame, repetitions: float = REPETITIONS, entropy: float | None = None,
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for, in a new order.

    Four columns are added: ``_weight`` of the source, ``_epoch`` (which reading of the source the row
    belongs to, from 0), ``_block`` and ``_place``; the mix is read in order of ``_block`` and ``_place``.
    A null source is a source of its own. Tokens are runs of characters other than white space; a text
    without any counts as one. Rows that repeat are read as often as they occur.
    """
    work = Workspace(docs.sparkSession, "mixing")
    tokens = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")
    order = _uniform(F.lit("last reading"), F.col("doc_id"), F.col("text"))
    rows = docs.select("source", tokens.alias("tokens"), order.alias("order"))
    buckets = work.save(rows.groupBy("source", F.floor(F.col("order") * BUCKETS).alias("bucket"))
                        .agg(F.sum("tokens").alias("tokens")), "buckets")
    sources = work.save(buckets.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = _exponent(sources, repetitions, entropy)

    most = sources.agg(F.max("tokens").alias("most")).first().most
    scaled = F.col("tokens") / F.lit(most)
    shares = sources.select("source", "tokens", F.pow(scaled, F.lit(exponent)).alias("power"),
                            F.pow(scaled, F.lit(exponent - 1)).alias("readings"))
    sums = shares.agg(F.sum("power").alias("power"), F.sum(F.col("tokens") * F.col("readings")).alias("budget")).first()
    shares = work.save(shares.select(
        "source", (F.col("power") / F.lit(sums.power)).alias("weight"), "readings",
        ((F.col("readings") - F.floor("readings")) * F.col("tokens")).alias("rest")), "shares")

    # the bucket in which the last reading ends, and the order at which it ends there
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = work.save(
        buckets.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(shares.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
        .select("s", "bucket", (F.col("rest") - F.col("before")).alias("room")), "ends")
    here = rows.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.floor(F.col("order") * BUCKETS) == F.col("bucket")))
    inside = Window.partitionBy("s").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    last = (here.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .filter("before < room").groupBy("s").agg(F.max("order").alias("last")))
    plan = work.save(shares.alias("a").join(last.alias("b"), F.col("a.source").eqNullSafe(F.col("b.s")), "left").select(
        F.col("source").alias("_source"), F.col("weight").alias("_weight"), F.col("readings").alias("_readings"),
        F.lit(math.ceil((sums.budget or 0) / block_tokens)).alias("_blocks"), F.coalesce("last", F.lit(-1.0)).alias("_last")), "plan")

    whole = F.floor("_readings").cast("int")
    epochs = F.sequence(F.lit(0), F.when(order <= F.col("_last"), whole).otherwise(whole - 1))
    mixed = (docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
             .select(*docs.columns, "_weight", "_readings", "_blocks", F.explode(epochs).alias("_epoch")))
    spot = _uniform(F.col("_epoch"), F.col("doc_id"), F.col("text"))
    phase = (F.col("_epoch") + spot * F.least(F.lit(1.0), F.col("_readings") - F.col("_epoch"))) / F.col("_readings")
    return mixed.select(*docs.columns, "_weight", "_epoch", F.floor(phase * F.col("_blocks")).alias("_block"),
                        F.xxhash64(F.lit("place"), "_epoch", "doc_id", "text").alias("_place"))


def source_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands where in a mix that repeats no source more than twice."""
    return mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "source", F.col("_weight").alias("weight"), F.col("_epoch").alias("epoch"),
        F.col("_block").alias("block"), F.col("_place").alias("place"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, with their columns, in the order of the mix.

    Files written from the result hold the mix in order of their names and rows.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    order = ("_block", "_place")
    return mix_sources(rows).repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
