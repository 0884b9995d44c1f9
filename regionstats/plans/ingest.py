"""Loading jobs: typed offence table, current offence counts, current population
and the current case snapshot, with the quarantines of rows that cannot be used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regionstats.plans.rates import ISO_DATE_SQL
from regionstats.session import new_work_dir
from regionstats.sources import cases, offences, population
from regionstats.sources.tables import Tables


def run_offence_ingest(raw: DataFrame, table_path: str, quarantine_path: str, load: str = "full") -> DataFrame:
    """Write one load of the typed table, and the rows it leaves out with a reason; return the table."""
    typed = offences.typed_offences(raw)
    offences.write_typed_offences(typed, table_path, load)
    offences.write_quarantine(offences.quarantined_offences(raw), f"{quarantine_path}/load={load}")
    return raw.sparkSession.read.parquet(table_path).select(*typed.columns)


def run_population_current(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the current population table and the rows whose dates do not parse; return the table."""
    population.current_population(raw).write.mode("overwrite").parquet(table_path)
    population.quarantined_population(raw).write.mode("overwrite").parquet(quarantine_path)
    return raw.sparkSession.read.parquet(table_path)


def run_offence_merge(raw: DataFrame, path: str, current: DataFrame | None = None) -> DataFrame:
    """Merge raw rows into the current offence table by key; write it to ``path`` and return it.

    ``path`` must not be the folder ``current`` is read from: the earlier table
    stays whole until the new one is complete, so a stopped run can start again.
    """
    offences.merge_current(current, offences.typed_offences(raw)).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def run_case_merge(reports: DataFrame, path: str, current: DataFrame | None = None) -> DataFrame:
    """Merge case reports into the snapshot by country and day, in the way of ``run_offence_merge``."""
    cases.merge_snapshot(current, reports).write.mode("overwrite").parquet(path)
    return reports.sparkSession.read.parquet(path)


def offence_current(raw: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """One current count per offence key from the valid rows; ``together`` as for ``current_offences``."""
    return offences.current_offences(offences.typed_offences(raw), together)


def population_current(raw: DataFrame) -> DataFrame:
    return population.current_population(raw)


def case_snapshot(reports: DataFrame) -> DataFrame:
    return cases.case_snapshot(reports)


def offence_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "offence_ingest")
    return run_offence_ingest(Tables(spark, tables_dir).offence_counts, f"{work}/typed", f"{work}/quarantine")


def offence_current_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_offence_merge(Tables(spark, tables_dir).offence_counts, new_work_dir(spark, "offence_current"))


def population_current_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "population_current")
    return run_population_current(Tables(spark, tables_dir).population_counts, f"{work}/current", f"{work}/quarantine")


def case_snapshot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_case_merge(Tables(spark, tables_dir).case_reports, new_work_dir(spark, "case_snapshot"))


# ---------------------------------------------------------------- DuckDB statements



OFFENCE_INGEST_SQL = f"""
SELECT office, state, district, category, type, try_cast(date AS DATE) AS period_date,
       CAST(year(try_cast(date AS DATE)) AS INTEGER) AS year, crimes, loaded_at
FROM offence_counts
WHERE state IS NOT NULL AND {ISO_DATE_SQL.format(c='date')}
"""

OFFENCE_CURRENT_SQL = f"""
SELECT office, state, district, category, type, period_date, crimes, loaded_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY office, state, district, category, type, period_date
           ORDER BY loaded_at DESC, crimes DESC NULLS LAST) AS rn
  FROM ({OFFENCE_INGEST_SQL}))
WHERE rn = 1
"""

POPULATION_CURRENT_SQL = f"""
SELECT row_no, state, period_date, sex, age, ethnicity, population,
       population * 1000.0 AS people
FROM (
  SELECT *, try_cast(date AS DATE) AS period_date,
         row_number() OVER (PARTITION BY state, try_cast(date AS DATE), sex, age, ethnicity
                            ORDER BY row_no DESC) AS rn
  FROM population_counts WHERE {ISO_DATE_SQL.format(c='date')})
WHERE rn = 1
"""

CASE_SNAPSHOT_SQL = """
SELECT country, report_date, confirmed, deaths, recovered, active, population, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, report_date
                               ORDER BY received_at DESC) AS rn
  FROM case_reports)
WHERE rn = 1
"""
