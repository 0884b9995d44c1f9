"""Classification of measures into classes, labels and colours.

A class includes its lower cut: with cuts 25, 40 and 80 the value 40 is in
class 2. Missing values (null or NaN) get no class unless the caller asks for
them to be treated as a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionstats.functions.numbers import nan_to_null

# Crime bands of the state map: cuts, then one label and one colour per band,
# lowest band first.
CRIME_BAND_CUTS = (25.0, 40.0, 80.0)
CRIME_BAND_LABELS = ("Low (<25)", "Moderate (25-40)", "High (>40)", "Very High (>80)")
CRIME_BAND_COLOURS = ("#fdfd96", "#f8b4b4", "#e53935", "#7f0000")

# Classes of the world maps: the active-case cuts, the per-capita cuts (cases
# per 10,000 people) and the four colours both use, lowest class first.
ACTIVE_CASE_CUTS = (10000.0, 100000.0, 500000.0)
PER_CAPITA_CUTS = (1.0, 10.0, 100.0)
CASE_CLASS_COLOURS = ("#fdbe85", "#fd8d3c", "#e6550d", "#a63603")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_index(c: Column | str, cuts: Sequence[float],
                    missing_as: float | None = None) -> Column:
    """Number of cuts less than or equal to the value; null for a missing value."""
    v = nan_to_null(_col(c).cast("double"))
    if missing_as is not None:
        v = F.coalesce(v, F.lit(float(missing_as)))
    count = F.lit(0)
    for cut in cuts:
        count = count + (v >= F.lit(float(cut))).cast("int")
    return F.when(v.isNotNull(), count)


def pick(values: Sequence[str], index: Column) -> Column:
    """The value at a 0-based index of a literal list; null for a null index."""
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def threshold_class(c: Column | str, cuts: Sequence[float], colours: Sequence[str],
                    missing_as: float | None = None) -> tuple[Column, Column]:
    """Class index and colour from n cuts and n + 1 colours."""
    if len(colours) != len(cuts) + 1:
        raise ValueError("threshold_class needs one more colour than cuts")
    idx = threshold_index(c, cuts, missing_as)
    return idx, pick(colours, idx)


def label_bands(c: Column | str, cuts: Sequence[float] = CRIME_BAND_CUTS,
                labels: Sequence[str] = CRIME_BAND_LABELS,
                missing_as: float | None = None) -> Column:
    """Label of the first cut the value is below, the last label at or above all."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("label_bands needs one more label than cuts")
    return pick(labels, threshold_index(c, cuts, missing_as))


def ordinal_class(label: Column | str, labels: Sequence[str],
                  colours: Sequence[str]) -> tuple[Column, Column]:
    """Position and colour of a label in a stated order; unknown labels give null."""
    lookup = F.create_map(*[x for i, (lab, col) in enumerate(zip(labels, colours))
                            for x in (F.lit(lab), F.struct(F.lit(i).alias("position"),
                                                           F.lit(col).alias("colour")))])
    hit = F.try_element_at(lookup, _col(label))
    return hit["position"], hit["colour"]


def log_position(c: Column | str, lo: Column, hi: Column) -> Column:
    """Place a value in [0, 1] on a log scale between ``lo`` and ``hi``.

    Null for a missing or non-positive value and when ``hi`` equals ``lo``.
    """
    v = nan_to_null(_col(c).cast("double"))
    return F.when(
        (v > 0) & (hi > lo),
        (F.ln(v) - F.ln(lo)) / (F.ln(hi) - F.ln(lo)),
    )
