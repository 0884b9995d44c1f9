"""Typed offence table: ingest raw counts, set bad rows aside, keep the current count.

Raw rows carry the period as text. Ingest keeps rows that can be placed in
space (a state) and time (an exact ISO date), adds the parsed date and its
year, and sends the rest to a quarantine with a reason. The current table
holds one row per offence key, the latest arrival winning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionstats.functions.dates import parse_iso_date
from regionstats.operators.latest import latest_by_key

OFFENCE_KEY = ("office", "state", "district", "category", "type", "period_date")
TYPED_COLUMNS = ("office", "state", "district", "category", "type", "period_date", "year",
                 "crimes", "loaded_at")
CURRENT_COLUMNS = ("office", "state", "district", "category", "type", "period_date",
                   "crimes", "loaded_at")


def quarantine_reason() -> Column:
    """Why a raw offence row cannot be placed; null for a good row."""
    return (F.when(F.col("state").isNull(), F.lit("null_state"))
             .when(parse_iso_date("date").isNull(), F.lit("bad_date")))


def typed_offences(raw: DataFrame) -> DataFrame:
    """Valid rows with ``period_date`` and ``year``; repeats are kept."""
    d = parse_iso_date("date")
    return (raw.filter(F.col("state").isNotNull() & d.isNotNull())
               .select("office", "state", "district", "category", "type",
                       d.alias("period_date"), F.year(d).alias("year"),
                       "crimes", "loaded_at"))


def quarantined_offences(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with a ``reason`` column."""
    return raw.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def current_offences(typed: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """One row per offence key: latest ``loaded_at``, then largest crimes (nulls lowest).

    ``together`` names columns of the key, or ``year``: rows equal in them lie in one partition, so that sums over
    groups that contain these columns need no further shuffle. A ``year`` named there is kept.
    """
    more = [name for name in together if name not in OFFENCE_KEY]
    rows = typed.repartition(*together) if together else typed
    return latest_by_key(rows, [*OFFENCE_KEY, *more], ["loaded_at", "crimes"],
                         keep=["crimes", "loaded_at"]).select(*CURRENT_COLUMNS, *more)


def write_typed_offences(typed: DataFrame, path: str, load: str = "full") -> None:
    """Write one load of the typed table, partitioned by load and year.

    A load replaces only what it wrote itself under the same name: running it
    again leaves one copy and no stale years, and a late batch, which has a name
    of its own, adds to the years that are there. Each task gets rows of one year
    or few, and no more than fit its memory, since they are sorted by year.
    """
    typed.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(f"{path}/load={load}")


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of typed rows into the current table; newest arrival wins.

    The merge is the same reduction as ``current_offences`` over the union,
    so re-applying a batch, or applying batches in another order, changes
    nothing.
    """
    rows = batch.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return current_offences(rows)
