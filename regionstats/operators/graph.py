"""Connected components of an undirected graph held as DataFrames.

Every round gives each node the neighbour (or itself) that comes first in a
random order drawn for that round, and contracts the graph to those chosen
nodes. The number of linked nodes is expected to fall by a constant factor each
time, so the number of rounds grows with the logarithm of the graph, also for
long paths. Rounds go on until no link is left; there is no limit to cut them
short. Each round is written as a table in the shared folder and read back.

Once at most ``local_links`` links are left, one task joins them with
union-find, which saves the rounds that small graphs would spend on
scheduling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regionstats.session import Workspace

LOCAL_LINKS = 1_000_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least node of each component, for the nodes of ``(src, dst)`` rows.

    All links join their components at once, the one with the greater least node to the other, until none does.
    """
    links = [np.zeros((2, 0), np.int64), *(np.stack([c.to_numpy() for c in batch.columns]) for batch in batches)]
    nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while np.any(root[a] != root[b]):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while np.any(root[root] != root):
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["id", "root"])


def component_labels(links: DataFrame, local_links: int = LOCAL_LINKS) -> DataFrame:
    """``(id, component)`` for every node that has a link to another node.

    ``links`` has columns ``src`` and ``dst`` of one orderable type; a null end
    or a link of a node to itself counts as no link. ``component`` is the least
    id of the component.
    """
    spark = links.sparkSession
    work = Workspace(spark, "connected_components")
    kind = links.schema["src"].dataType
    left = work.save(links.select("src", "dst").filter("src <> dst").distinct(), "links")
    rounds: list[DataFrame] = []
    while count := left.count():
        if count <= local_links and isinstance(kind, T.LongType):
            rounds.append(work.save(left.coalesce(1).mapInArrow(_union_find, "id long, root long"),
                                    "roots"))
            break
        order = F.xxhash64(F.lit(len(rounds)), F.col("id"))
        ends = F.explode(F.array(F.struct(F.col("src").alias("at"), F.col("dst").alias("id")),
                                 F.struct(F.col("src").alias("at"), F.col("src").alias("id")),
                                 F.struct(F.col("dst").alias("at"), F.col("src").alias("id")),
                                 F.struct(F.col("dst").alias("at"), F.col("dst").alias("id"))))
        first = (left.select(ends.alias("e")).select("e.at", "e.id")
                 .groupBy("at").agg(F.min(F.struct(order.alias("order"), "id")).alias("first")))
        chosen = work.save(first.select(F.col("at").alias("id"), F.col("first.id").alias("root")),
                           "roots")
        rounds.append(chosen)
        src, dst = (chosen.select(F.col("id").alias(end), F.col("root").alias(f"_{end}"))
                    for end in ("src", "dst"))
        met = left.join(src, "src").join(dst, "dst").filter("_src <> _dst")
        left = work.save(met.select(F.least("_src", "_dst").alias("src"),
                                    F.greatest("_src", "_dst").alias("dst")).distinct(), "links")
    if not rounds:
        return work.finish(left.select(F.col("src").alias("id"), F.col("src").alias("component")))
    labels = rounds[-1]
    for step in reversed(rounds[:-1]):
        later = labels.select(F.col("id").alias("root"), F.col("root").alias("_later"))
        labels = work.save(step.join(later, "root", "left").select(
            "id", F.coalesce("_later", "root").alias("root")), "labels")
    least = labels.groupBy("root").agg(F.min("id").alias("component"))
    return work.finish(labels.join(least, "root").select("id", "component"))


def connected_components(nodes: DataFrame, edges: DataFrame, local_links: int = LOCAL_LINKS
                         ) -> DataFrame:
    """``(id, component)``: the least node id of each node's component.

    ``nodes`` has a column ``id`` and ``edges`` columns ``src`` and ``dst``
    of the same (orderable) type, such as a struct of a composite key. Edges
    whose ends are not both nodes are ignored.
    """
    ids = nodes.select("id").distinct()
    known = (edges.select("src", "dst").join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    labels = component_labels(known, local_links)
    return ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
