"""Streaming case snapshot: upsert arriving reports, newest arrival per country and day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regionstats.session import new_work_dir
from regionstats.sources.cases import case_snapshot
from regionstats.sources.tables import CASE_REPORTS, table_path
from regionstats.streaming.common import COMPACT_EVERY, log_batch, read_stream, reduced_log, run_to_end

SNAPSHOT_SCHEMA = ("country string, report_date date, confirmed bigint, deaths bigint, "
                   "recovered bigint, active bigint, population bigint, "
                   "received_at timestamp_ntz")


def start_snapshot(stream: DataFrame, log_path: str, checkpoint: str,
                   available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Log each batch, reduced to its newest report per key, by batch id; compact the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, batch_id, log_path, SNAPSHOT_SCHEMA, case_snapshot, compact_every)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def snapshot_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The current snapshot: newest arrival per (country, report_date) over the log."""
    return reduced_log(spark, log_path, SNAPSHOT_SCHEMA, case_snapshot)


def case_stream_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "case_stream_latest")
    log = os.path.join(work, "log")
    stream = read_stream(spark, table_path(tables_dir, "case_reports"), CASE_REPORTS)
    run_to_end(start_snapshot(stream, log, os.path.join(work, "_checkpoint")))
    return snapshot_table(spark, log)
