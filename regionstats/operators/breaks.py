"""Class breaks for a measure: exact natural breaks and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKS_SCHEMA = "class_index int, lower double, upper double, n_values long"


def natural_breaks(df: DataFrame, column: str, k: int = 4) -> DataFrame:
    """Exact natural breaks of a measure into ``k`` classes.

    Values are first reduced to distinct values with counts by Spark; equal
    values therefore never split. The dynamic programme then runs in one
    Python task over the distinct values of the measure, which is the size of
    the region list (one rate per region), not of the fact data.
    """
    def breaks_frame(pdf: pd.DataFrame) -> pd.DataFrame:
        """Optimal contiguous classes of weighted distinct values (Fisher-Jenks).

        ``pdf`` holds distinct ``value`` with ``n`` repeats. The cost of a class
        is its weighted sum of squared deviations from its mean; a suffix table
        of optimal costs lets the cuts be chosen left to right, each as small as
        an optimal partition allows.
        """
        pdf = pdf.sort_values("value")
        x = pdf["value"].to_numpy(dtype=float)
        w = pdf["n"].to_numpy(dtype=float)
        m = len(x)
        if m == 0:
            return pd.DataFrame({"class_index": [], "lower": [], "upper": [], "n_values": []})
        kk = min(k, m)
        xc = x - x.mean()
        cw = np.concatenate([[0.0], np.cumsum(w)])
        c1 = np.concatenate([[0.0], np.cumsum(w * xc)])
        c2 = np.concatenate([[0.0], np.cumsum(w * xc * xc)])

        def cost(i, j):
            # classes hold values i..j-1 (half-open), vectorised over i or j
            sw = cw[j] - cw[i]
            s1 = c1[j] - c1[i]
            return np.maximum((c2[j] - c2[i]) - s1 * s1 / sw, 0.0)

        inf = np.inf
        # suf[c][i]: least cost of values i..m-1 in c classes
        suf = np.full((kk + 1, m + 1), inf)
        suf[0][m] = 0.0
        idx = np.arange(m + 1)
        for c in range(1, kk + 1):
            for i in range(m - c, -1, -1):
                ends = idx[i + 1: m - c + 2]
                if len(ends) == 0:
                    continue
                suf[c][i] = np.min(cost(i, ends) + suf[c - 1][ends])
        cuts = []
        start = 0
        for c in range(kk, 0, -1):
            ends = idx[start + 1: m - c + 2]
            total = cost(start, ends) + suf[c - 1][ends]
            best = total.min()
            tol = 1e-9 * max(1.0, abs(best))
            end = int(ends[np.nonzero(total <= best + tol)[0][0]])
            cuts.append((start, end))
            start = end
        rows = [(ci, float(x[a]), float(x[b - 1]), int(w[a:b].sum())) for ci, (a, b) in
                enumerate(cuts)]
        return pd.DataFrame(rows, columns=["class_index", "lower", "upper", "n_values"])

    distinct = (df.filter(F.col(column).isNotNull() & ~F.isnan(column))
                  .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    return (distinct.groupBy(F.lit(0).alias("_all"))
                    .applyInPandas(breaks_frame, BREAKS_SCHEMA))


def approx_quantile_cuts(df: DataFrame, column: str, qs: Sequence[float] = (0.25, 0.5, 0.75),
                         accuracy: int = 10000) -> DataFrame:
    """Approximate quantile cuts ``(q, cut)``, each an input value.

    Spark's Greenwald-Khanna sketch is merged partially on every partition;
    the rank error is at most ``1 / accuracy`` of the row count. With no
    values every cut is null.
    """
    c = F.col(column)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    pa = df.filter(c.isNotNull() & ~F.isnan(c)).agg(
        F.percentile_approx(c, qarr, accuracy).alias("_cuts"))
    rows = F.explode(F.arrays_zip(qarr.alias("q"),
                                  F.coalesce(F.col("_cuts"),
                                             F.array_repeat(F.lit(None).cast("double"), len(qs)))
                                  .alias("cut")))
    return pa.select(rows.alias("r")).select(F.col("r.q").alias("q"),
                                             F.col("r.cut").cast("double").alias("cut"))
