"""Yearly rates of every state, kept current while offence counts and population revisions both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionstats.functions.dates import is_iso_date, parse_iso_date
from regionstats.functions.numbers import rate_per, round_half_even, scale_units
from regionstats.plans.rates import DEFAULT, RateSpec, is_population_total, qualifying_facts
from regionstats.session import new_work_dir
from regionstats.sources.tables import OFFENCE_COUNTS, POPULATION_COUNTS, table_path
from regionstats.streaming.common import latest_batch, read_stream, run_to_end

RATES_SCHEMA = "state string, year int, total_crimes bigint, crimes_per_10k_population double"


def start_live_rates(offences: DataFrame, population: DataFrame, rates_path: str, checkpoint: str,
                     spec: RateSpec = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Publish the rate table again whenever either stream brings rows.

    Both streams feed one running aggregation, so neither waits for the other and no row expires:
    its state is one row for each state and year, with the offence total and the population row of
    the highest ``row_no``. Neither depends on the order of arrival. The state and the read positions
    are kept together in ``checkpoint``; after a stop, a batch that was not finished is run again and
    replaces its own table under ``rates_path``. ``current_rates`` reads the last whole one.
    """
    facts = qualifying_facts(offences, spec, None, spec.categories).select(
        "state", "year", F.lit(1).alias("is_fact"), F.col("crimes").cast("long").alias("crimes"),
        F.lit(None).cast("long").alias("row_no"), F.lit(None).cast("double").alias("population"))
    people = population.filter(is_population_total(spec) & F.col("state").isNotNull() & is_iso_date("date")).select(
        "state", F.year(parse_iso_date("date")).alias("year"), F.lit(0).alias("is_fact"), F.lit(None).cast("long").alias("crimes"),
        F.col("row_no").cast("long").alias("row_no"), F.col("population").cast("double").alias("population"))
    running = facts.unionByName(people).groupBy("state", "year").agg(
        F.max("is_fact").alias("has_facts"), F.coalesce(F.sum("crimes"), F.lit(0)).alias("total_crimes"),
        F.max_by("population", "row_no").alias("population"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = batch.filter("has_facts = 1").withColumn("people", scale_units(F.col("population"), spec.population_unit))
        rates.select("state", F.col("year").cast("int").alias("year"), "total_crimes",
                     round_half_even(rate_per("total_crimes", "people", spec.per), 2).alias("crimes_per_10k_population")
                     ).write.mode("overwrite").parquet(f"{rates_path}/batch_id={batch_id}")

    writer = running.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_rates(spark: SparkSession, rates_path: str) -> DataFrame:
    """``(state, year, total_crimes, crimes_per_10k_population)`` as last published; empty before the first batch."""
    return latest_batch(spark, rates_path, RATES_SCHEMA)


def live_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates after both tables have arrived as streams."""
    work = new_work_dir(spark, "live_rates")
    offences, population = (read_stream(spark, table_path(tables_dir, name), schema) for name, schema in (
        ("offence_counts", OFFENCE_COUNTS), ("population_counts", POPULATION_COUNTS)))
    run_to_end(start_live_rates(offences, population, f"{work}/rates", f"{work}/_checkpoint"))
    return current_rates(spark, f"{work}/rates")
