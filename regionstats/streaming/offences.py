"""Streaming offence jobs: running rate table, late rows and the current table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regionstats.plans.rates import DEFAULT, RateSpec, add_rate, qualifying_facts, state_people
from regionstats.session import new_work_dir
from regionstats.sources import offences as off
from regionstats.sources.tables import OFFENCE_COUNTS, table_path
from regionstats.streaming.common import COMPACT_EVERY, log_batch, read_log, read_stream, reduced_log, run_to_end

CURRENT_SCHEMA = ("office string, state string, district string, category string, "
                  "type string, period_date date, crimes bigint, loaded_at timestamp_ntz")


def start_rate_totals(stream: DataFrame, population: DataFrame, rates_path: str,
                      checkpoint: str, spec: RateSpec = DEFAULT,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the regional rate table at ``rates_path`` current.

    Qualifying rows are totalled per state by a stateful streaming
    aggregation (its state lives in the checkpoint); after every batch the
    totals meet the static population and overwrite the small rate table.
    """
    facts = qualifying_facts(stream, spec, spec.year, spec.categories)
    totals = facts.groupBy("state").agg(
        F.coalesce(F.sum("crimes"), F.lit(0)).cast("long").alias("total_crimes"))
    people = state_people(population, spec.year, spec)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = add_rate(batch, people, ["state"], spec).select(
            "state", "total_crimes", "crimes_per_10k_population")
        rates.write.mode("overwrite").parquet(rates_path)

    w = (totals.writeStream.outputMode("complete").foreachBatch(publish)
               .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_late_rows(stream: DataFrame, totals_path: str, late_path: str, checkpoint: str,
                    spec: RateSpec = DEFAULT, close_month: int = 5,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Split yearly totals into rows on time and late; late rows to a side table.

    A year's books close at 00:00 on the first day of ``close_month`` of the
    next year; a row loaded at or after that is late.
    """
    facts = qualifying_facts(stream, spec, None, spec.categories)
    closes = F.make_timestamp_ntz(F.col("year") + 1, F.lit(close_month), F.lit(1), F.lit(0),
                                  F.lit(0), F.lit(0))
    facts = facts.withColumn("late", F.col("loaded_at") >= closes)
    agg = facts.groupBy("state", F.col("year").cast("int").alias("year")).agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("crimes"))), F.lit(0)).cast("long")
        .alias("on_time_total"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("crimes"))), F.lit(0)).cast("long")
        .alias("late_total"),
        F.count_if(F.col("late")).cast("long").alias("n_late"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    q1 = (agg.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(checkpoint, "totals")))
    late = facts.filter("late").drop("late")
    q2 = (late.writeStream.format("parquet").outputMode("append")
              .option("path", late_path)
              .option("checkpointLocation", os.path.join(checkpoint, "late_rows")))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    return [q1.start(), q2.start()]


def start_current(stream: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True, compact_every: int = COMPACT_EVERY) -> list[StreamingQuery]:
    """Merge arriving rows into the current offence table, kept as a compacted batch log.

    Of each micro-batch, invalid rows go to the quarantine and valid rows, typed and reduced
    to one row per key, to the log, both under the batch's id with overwrite, so a replayed
    batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        log_batch(off.typed_offences(batch), batch_id, log_path, CURRENT_SCHEMA, off.current_offences, compact_every)
        off.quarantined_offences(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_path, f"batch_id={batch_id}"))

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return [w.start()]


def quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every quarantined raw row with its reason."""
    schema = T.StructType(OFFENCE_COUNTS.fields + [T.StructField("reason", T.StringType())])
    return read_log(spark, quarantine_path, schema).drop("batch_id")


def current_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The current offence table: the newest-arrival reduction over the whole log."""
    return reduced_log(spark, log_path, CURRENT_SCHEMA, off.current_offences)


# ---------------------------------------------------------------- from tables

def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "offence_counts"), OFFENCE_COUNTS)


def offence_stream_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from regionstats.sources.tables import Tables
    work = new_work_dir(spark, "offence_stream_totals")
    rates_path = os.path.join(work, "rates")
    run_to_end(start_rate_totals(_source(spark, tables_dir),
                                 Tables(spark, tables_dir).population_counts, rates_path,
                                 os.path.join(work, "_checkpoint")))
    return spark.read.parquet(rates_path)


def offence_stream_late_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "offence_stream_late_rows")
    totals = os.path.join(work, "totals")
    for q in start_late_rows(_source(spark, tables_dir), totals, os.path.join(work, "late_rows"),
                             os.path.join(work, "_checkpoint")):
        run_to_end(q)
    return spark.read.parquet(totals)


def offence_stream_current_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "offence_stream_current")
    log = os.path.join(work, "log")
    for q in start_current(_source(spark, tables_dir), log, os.path.join(work, "quarantine"),
                           os.path.join(work, "_checkpoint")):
        run_to_end(q)
    return current_table(spark, log)


# ---------------------------------------------------------------- DuckDB statements

LATE_ROWS_SQL = """
WITH f AS (
  SELECT state, CAST(year(try_cast(date AS DATE)) AS INTEGER) AS year, crimes,
         loaded_at >= make_timestamp(year(try_cast(date AS DATE)) + 1, 5, 1, 0, 0, 0) AS late
  FROM offence_counts
  WHERE state IS NOT NULL AND state <> 'Veloria' AND district = 'All' AND type = 'all'
    AND category IN ('assault', 'property')
    AND length(date) = 10 AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(date AS DATE) IS NOT NULL)
SELECT state, year,
       CAST(coalesce(sum(crimes) FILTER (WHERE NOT late), 0) AS BIGINT) AS on_time_total,
       CAST(coalesce(sum(crimes) FILTER (WHERE late), 0) AS BIGINT) AS late_total,
       count(*) FILTER (WHERE late) AS n_late
FROM f GROUP BY state, year
"""
