"""Near-identical embeddings by products of int8 tiles, with exact decisions.

Vectors are compared within their label. A label is cut into blocks, and every
pair of blocks is a tile that one task works on. There, unit vectors are rounded
to int8 and multiplied; each vector carries the exact length of its rounding
error, which bounds how far a product can be off. Only pairs that may reach the
threshold within that bound are computed again in double precision.

Equal vectors count as one with a weight, and a tile reports a count and one link
to its component for each vector, never its pairs. Work grows with the square of
a label's distinct vectors, spread evenly over tiles: an exact search in many
dimensions has no shorter way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.tables import read_table
from regionstats.operators.graph import component_labels
from regionstats.session import Workspace

THRESHOLD = 0.98
BLOCK_ROWS = 2048
STRIP = 256


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(q, scale, error)``: int8 rows, their scales, and bounds of ``|unit - scale * q|``."""
    scale = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    q = np.rint(unit / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(unit - scale[:, None] * q, axis=1) + 1e-12


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 rows; sums below 2**24 are exact in single precision."""
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    return a.astype(kind) @ b.astype(kind).T


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield ``(i, js)``: rows of ``b`` whose cosine with row ``i`` of ``a`` reaches the threshold."""
    size_a, size_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    qa, sa, ea = quantise(a / size_a[:, None])
    qb, sb, eb = quantise(b / size_b[:, None])
    for lo in range(0, len(a), STRIP):
        strip = slice(lo, lo + STRIP)
        near = _products(qa[strip], qb) * sa[strip, None] * sb
        near += ea[strip, None] * (1 + eb) + eb
        i, j = np.nonzero(near >= threshold - 1e-6)
        for k in range(0, len(i), 1 << 16):
            m, n = i[k:k + (1 << 16)] + lo, j[k:k + (1 << 16)]
            exact = np.einsum("ij,ij->i", a[m], b[n]) / (size_a[m] * size_b[n])
            m, n = m[exact >= threshold], n[exact >= threshold]
            starts = np.flatnonzero(np.diff(m, prepend=-1))
            for s, e in zip(starts, [*starts[1:], len(m)], strict=True):
                yield int(m[s]), n[s:e]


def _tile(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        node, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
        vectors = table.column("vector").combine_chunks()
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(side), -1)
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        same = not len(second) and not table.column("tile_other")[0].as_py()
        second = first if same else second
        count, group = np.zeros(len(side), np.int64), np.arange(len(side))
        if len(first) and len(second):
            for i, js in linked_pairs(x[first], x[second], threshold):
                own, others = first[i], second[js]
                others = others[others != own]
                count[own] += weight[others].sum()
                if not same:
                    count[others] += weight[own]
                met = np.unique(group[np.append(others, own)])
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        has = count > 0
        return pa.table({"node": node[has], "links": count[has], "other": node[group[has]]})

    return links


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Two rows link when their labels are equal and not null and the cosine of their vectors,
    in double precision, is at least ``threshold``. ``n_links`` counts the other rows that a
    row links with, ``component_id`` is the least ``vec_id`` that links reach, ``kept`` marks
    the row that has it. Vectors that are null, empty, zero or hold a null or a value that is
    not finite link with nothing, nor do vectors of different lengths. Rows that repeat a
    ``vec_id`` are rows of their own.
    """
    work = Workspace(vectors.sparkSession, "embedding_pairs")
    v = F.col("vector")
    usable = (F.col("label").isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    # adding zero turns a negative zero into zero, so that equal vectors are grouped
    rows = vectors.select(F.col("vec_id").cast("long"), "label",
                          F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"))
    rows = rows.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    classes = work.save(
        rows.filter(F.col("key").isNotNull()).groupBy("label", "vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("vec_id"))
        .withColumns({"node": F.monotonically_increasing_id(), "size": F.size("vector")}), "classes")

    blocks = (classes.groupBy("label", "size").agg(F.count("*").alias("n"))
              .select("label", "size", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    placed = classes.join(blocks, ["label", "size"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("tile_first"), F.greatest("block", other).alias("tile_second"),
        (F.col("block") > other).cast("int").alias("side")))
    cells = placed.select("label", "size", "node", "weight", "vector", F.explode(tiles).alias("t")).select(
        "label", "size", "t.*", (F.col("t.tile_first") != F.col("t.tile_second")).alias("tile_other"),
        "node", "weight", "vector")
    found = work.save(cells.groupBy("label", "size", "tile_first", "tile_second").applyInArrow(
        _tile(threshold), "node long, links long, other long"), "found")

    label = component_labels(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (classes.select("node", "label", "vector", "vec_id", "weight").join(counts, "node", "left")
             .join(label.withColumnRenamed("id", "node"), "node", "left")
             .withColumn("group", F.coalesce("component", "node")))
    least = known.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    known = known.join(least, "group").select(
        "label", "vector", "component_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = rows.filter(F.col("key").isNotNull()).join(known, ["label", "vector"])
    alone = rows.filter(F.col("key").isNull()).withColumns(
        {"component_id": F.col("vec_id"), "n_links": F.lit(0).cast("long")})
    return work.finish(linked.unionByName(alone).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
