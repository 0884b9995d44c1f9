"""Bordering shapes of one document joined to regions.

A region never leaves its document, and a document lists its shapes in one row to begin with, so the
shapes and borders of each document are handled together, documents in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame


def joined(sizes: list[float], borders: Iterable[tuple[int, int]], enough: float = math.inf) -> list[int]:
    """The least member of each one's region, after every border in turn has joined its two regions.

    A border between regions that both have ``enough`` at its turn joins nothing.
    """
    root, size = list(range(len(sizes))), list(sizes)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in borders:
        low, high = sorted((top(a), top(b)))
        if low != high and min(size[low], size[high]) < enough:
            root[high] = low
            size[low] += size[high]
    return [top(i) for i in range(len(sizes))]


def joined_regions(features: DataFrame, borders: DataFrame, enough: float = math.inf) -> DataFrame:
    """``(doc_id, feature_index, region_index)``: the region of every feature, named after its least feature index.

    ``features`` has ``(doc_id, feature_index, size)``, one row each; ``borders`` has ``(doc_id, feature_a, feature_b,
    turn)``. Borders are taken by ``turn``, then by their two features; those of unknown features count for nothing.
    """
    def regions(shapes: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        shapes = shapes.sort_values("feature_index", ignore_index=True)
        place = {feature: i for i, feature in enumerate(shapes["feature_index"])}
        pairs = pairs[pairs["feature_a"].isin(place) & pairs["feature_b"].isin(place)]
        pairs = pairs.sort_values(["turn", "feature_a", "feature_b"])
        steps = zip(pairs["feature_a"].map(place), pairs["feature_b"].map(place), strict=True)
        least = joined(shapes["size"].tolist(), steps, enough)
        return shapes[["doc_id", "feature_index"]].assign(region_index=shapes["feature_index"].to_numpy()[least])

    return features.select("doc_id", "feature_index", "size").groupBy("doc_id").cogroup(
        borders.select("doc_id", "feature_a", "feature_b", "turn").groupBy("doc_id")).applyInPandas(
        regions, "doc_id bigint, feature_index int, region_index int")
