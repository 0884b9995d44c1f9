"""The point of every shape that lies farthest from its edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.operators.geometry import FEATURE_KEY

TOLERANCE = 0.0005
#: Distances between points and edges that are held at once.
AT_ONCE = 1 << 20


def depths(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Distance of every point to the nearest edge, negative outside the shape (even-odd rule)."""
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    square = np.where((dx == 0) & (dy == 0), 1.0, dx * dx + dy * dy)
    out = []
    step = max(AT_ONCE // len(edges), 1)
    for i in range(0, len(points), step):
        x, y = points[i:i + step, :1], points[i:i + step, 1:]
        t = np.clip(((x - x1) * dx + (y - y1) * dy) / square, 0, 1)
        far = np.sqrt(((x1 + t * dx - x) ** 2 + (y1 + t * dy - y) ** 2).min(axis=1))
        straddles = (y1 > y) != (y2 > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            crossed = straddles & (x < dx * (y - y1) / dy + x1)
        out.append(np.where(crossed.sum(axis=1) % 2 == 1, far, -far))
    return np.concatenate(out)


def _some_inside(edges: np.ndarray) -> np.ndarray:
    """A point in the longest inner stretch on lines halfway between neighbouring corners, so thin shapes have one too."""
    x1, y1, x2, y2 = edges[edges[:, 0] != edges[:, 2]].T
    cuts = np.unique(np.concatenate((x1, x2)))
    best, place = 0.0, edges[0, :2]
    for x in (cuts[1:] + cuts[:-1]) / 2:
        on = (x1 < x) != (x2 < x)
        y = np.sort((y1 + (y2 - y1) * (x - x1) / np.where(x1 == x2, 1, x2 - x1))[on])
        gaps = y[1::2] - y[:len(y) // 2 * 2:2]
        if len(gaps) and gaps.max() > best:
            best, k = gaps.max(), int(gaps.argmax())
            place = np.array([x, (y[2 * k] + y[2 * k + 1]) / 2])
    return place


def deepest_point(edges: np.ndarray, tolerance: float = TOLERANCE) -> tuple[float, float, float] | None:
    """``(x, y, depth)`` of an inner point at most ``tolerance`` less deep than the deepest; None without an inside.

    Squares over the shape are halved as long as they may hold a deeper point than the best one known: no point of a
    square is deeper than its middle by more than half its diagonal.
    """
    corners = np.concatenate((edges[:, :2], edges[:, 2:]))
    low, high = corners.min(axis=0), corners.max(axis=0)
    best, place = 0.0, None
    half = max(high - low) / 2
    points = ((low + high) / 2)[None]
    while len(points):
        depth = depths(points, edges)
        if depth.max() > best:
            best, place = float(depth.max()), points[depth.argmax()]
        half /= 2
        points = points[depth + 2 * half * np.sqrt(2) > best + tolerance]
        points = (points[:, None] + half * np.array([(-1, -1), (-1, 1), (1, -1), (1, 1)])).reshape(-1, 2)
    if place is None:
        # no square's middle is inside, so the shape is thinner than the tolerance and any inner point will do
        place = _some_inside(edges)
        best = float(depths(place[None], edges)[0])
    return (float(place[0]), float(place[1]), best) if best > 0 else None


def _edges(rings: pa.Array) -> np.ndarray:
    """``(x1, y1, x2, y2)`` of all edges of one shape's closed rings."""
    ends = np.cumsum(rings.value_lengths().to_numpy())
    points = rings.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    edges = np.delete(np.hstack([points[:-1], points[1:]]), ends[:-1] - 1, axis=0)
    return edges[np.isfinite(edges).all(axis=1)]


def deepest_points(polygons: DataFrame) -> DataFrame:
    """``(doc_id, object_name, feature_index, lon, lat, depth)`` of every shape; nulls for one without an inside.

    ``polygons`` has the first three columns and the positions of all rings of the shape's polygons.
    """

    def search(shapes: pa.Array) -> pa.Array:
        edges = (_edges(shapes.slice(i, 1).flatten()) for i in range(len(shapes)))
        found = [len(e) and deepest_point(e) or (None,) * 3 for e in edges]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.float64()) for i in range(3)], ["lon", "lat", "depth"])

    found = polygons.select(*FEATURE_KEY, F.arrow_udf(search, "lon double, lat double, depth double")(F.flatten("polygons")).alias("point"))
    return found.select(*FEATURE_KEY, "point.*")
