"""Writing map tables as CSV for drawing tools, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.functions.dates import iso_date_in_year
from regionstats.plans.rates import DEFAULT, RateSpec, is_population_total, rate_funnel, regional_rates
from regionstats.session import new_work_dir
from regionstats.sources.csv import read_csv, read_csv_typed, write_csv
from regionstats.sources.tables import OFFENCE_COUNTS, POPULATION_COUNTS, Tables

RATE_TABLE_SCHEMA = "state string, total_crimes bigint, crimes_per_10k_population double"


def write_rate_table(rates: DataFrame, path: str) -> None:
    """Write the rate table as a CSV folder with a header, replacing earlier output."""
    write_csv(rates.select("state", "total_crimes", "crimes_per_10k_population"), path)


def run_rate_job(offences: DataFrame, population: DataFrame, path: str,
                 spec: RateSpec = DEFAULT) -> DataFrame:
    """The rate job as scheduled: write the rate table and its row counts, and return the written table.

    Under ``path``, ``rates`` holds the table and ``row_counts`` the offence rows
    before and after each filter and the population rows kept, both as CSV with a
    header. Earlier output is replaced; a re-run after a stop leaves one copy.
    """
    write_rate_table(regional_rates(offences, population, spec), f"{path}/rates")
    kept = population.filter(is_population_total(spec) & iso_date_in_year("date", spec.year))
    funnel = rate_funnel(offences, spec)
    counts = funnel.select(F.lit("offences").alias("input"), *funnel.columns).unionByName(
        kept.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("input", F.lit("population")),
        allowMissingColumns=True)
    write_csv(counts, f"{path}/row_counts")
    return read_rate_table(population.sparkSession, f"{path}/rates")


def run_rate_job_from_csv(spark: SparkSession, offences_path: str, population_path: str, path: str,
                          spec: RateSpec = DEFAULT, line_breaks: bool = False) -> DataFrame:
    """The rate job on two raw CSV folders with headers, read with declared types.

    ``line_breaks`` is needed where names hold line breaks; each input file is then read in one task.
    """
    return run_rate_job(read_csv(spark, offences_path, OFFENCE_COUNTS, line_breaks=line_breaks),
                        read_csv(spark, population_path, POPULATION_COUNTS, line_breaks=line_breaks), path, spec)


def read_rate_table(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, RATE_TABLE_SCHEMA, line_breaks=True)


def rates_csv_roundtrip(rates: DataFrame, path: str) -> DataFrame:
    """Write the rate table to ``path`` and return it read back with declared types."""
    write_rate_table(rates, path)
    return read_rate_table(rates.sparkSession, path)


def gazetteer_csv_roundtrip(gazetteer: DataFrame, path: str) -> DataFrame:
    """Write the gazetteer to ``path`` and read it back; 'NA' stays a code, and a coordinate that is no number is null."""
    write_csv(gazetteer.select("country", "latitude", "longitude", "name"), path)
    return read_csv_typed(gazetteer.sparkSession, path, {"latitude": "double", "longitude": "double"}, line_breaks=True)


def regional_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return run_rate_job(t.offence_counts, t.population_counts, new_work_dir(spark, "regional_rates"))


def rates_csv_roundtrip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rates = regional_rates(t.offence_counts, t.population_counts)
    return rates_csv_roundtrip(rates, new_work_dir(spark, "rate_table_csv"))


def gazetteer_csv_roundtrip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gazetteer_csv_roundtrip(t.gazetteer, new_work_dir(spark, "gazetteer_csv"))
