"""Streaming boundary features: documents become feature rows as they land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionstats.operators.latest import latest_by_key
from regionstats.session import Workspace, new_work_dir
from regionstats.sources import boundaries as bnd
from regionstats.sources.tables import BOUNDARY_DOCS, table_path
from regionstats.streaming.common import read_log, read_stream, run_to_end

FEATURE_SCHEMA = ("doc_id bigint, object_name string, feature_index int, geometry_type string, "
                  "properties map<string,string>, arcs array<array<array<bigint>>>")


def start_features(stream: DataFrame, features_path: str, quarantine_path: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse each batch once; write its features and its quarantine by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        work = Workspace(batch.sparkSession, "boundary_batches")
        parsed = work.save(bnd.parse_documents(batch).drop("body"), "parsed")
        bnd.features(bnd.valid_parsed(parsed)).write.mode("overwrite").parquet(
            os.path.join(features_path, f"batch_id={batch_id}"))
        parsed.filter(~F.col("valid_json")).select("doc_id", "path").write.mode(
            "overwrite").parquet(os.path.join(quarantine_path, f"batch_id={batch_id}"))
        work.drop()

    w = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def feature_table(spark: SparkSession, features_path: str) -> DataFrame:
    """Features with one copy per document: the latest batch that processed it."""
    log = read_log(spark, features_path, FEATURE_SCHEMA)
    last = log.groupBy("doc_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["doc_id", "batch_id"]).drop("batch_id")


def quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    log = read_log(spark, quarantine_path, "doc_id bigint, path string")
    return latest_by_key(log, ["doc_id"], ["batch_id"], keep=["path"])


def boundary_stream_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "boundary_stream_features")
    feats = os.path.join(work, "features")
    stream = read_stream(spark, table_path(tables_dir, "boundary_docs"), BOUNDARY_DOCS)
    run_to_end(start_features(stream, feats, os.path.join(work, "quarantine"),
                              os.path.join(work, "_checkpoint")))
    return feature_table(spark, feats)
