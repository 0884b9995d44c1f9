"""Case report snapshot: one current report per country and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.operators.latest import latest_by_key

CASE_KEY = ("country", "report_date")
CASE_COLUMNS = ("country", "report_date", "confirmed", "deaths", "recovered", "active",
                "population", "received_at")


def case_snapshot(reports: DataFrame) -> DataFrame:
    """The report with the latest ``received_at`` per (country, report_date).

    Reports tied on arrival time are copies, so the other columns only break
    ties deterministically. The same reports in any order or batches, or
    applied twice, give the same table.
    """
    return latest_by_key(reports, CASE_KEY,
                         ["received_at"],
                         keep=["received_at", "confirmed", "deaths", "recovered", "active",
                               "population"]).select(*CASE_COLUMNS)


def snapshot_on(reports: DataFrame, day: str) -> DataFrame:
    """The current report of every country for one day (``yyyy-MM-dd``)."""
    one_day = reports.filter(F.col("report_date") == F.to_date(F.lit(day)))
    return case_snapshot(one_day)


def merge_snapshot(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of reports into a snapshot; the newest arrival wins."""
    rows = batch.select(*CASE_COLUMNS)
    if current is not None:
        rows = current.select(*CASE_COLUMNS).unionByName(rows)
    return case_snapshot(rows)

