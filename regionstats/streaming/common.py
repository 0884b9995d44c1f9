"""Shared pieces of the streaming jobs.

Tables that a stream keeps current are logs: every batch is written under its own
id, and reading reduces all of them to one row per key. Every ``COMPACT_EVERY``
batches the log up to there is written once more in reduced form, and readers start
from the last of these. Folders that a newer one stands for may be deleted at any time
when no reader uses them; the jobs leave them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Source bytes of one batch, so that a long backlog is worked off in pieces.
BATCH_BYTES = 64 << 30
COMPACT_EVERY = 20


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A Parquet folder (or file) as a stream of newly arriving files.

    A batch ends at ``max_files_per_trigger`` files if given, else at ``max_bytes_per_trigger``;
    what is left waits for the next batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    folder, glob = _folder_and_filter(spark, path)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source watches a folder; a single file becomes its folder
    plus a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def _complete(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the folders ``path/name=n`` that were written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in fs.globStatus(pattern) or [])


def read_log(spark: SparkSession, path: str, schema: T.StructType | str, after: int = -1) -> DataFrame:
    """Every batch of the log later than ``after``, with its ``batch_id``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    batches = [f"{path}/batch_id={i}" for i in _complete(spark, path, "batch_id") if i > after]
    if not batches:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*batches)


def latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last batch of the log that was written to the end, for tables that every batch writes as a whole."""
    last = max(_complete(spark, path, "batch_id"), default=-1)
    return read_log(spark, path, schema, last - 1).drop("batch_id")


def reduced_log(spark: SparkSession, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame],
                before: int | None = None) -> DataFrame:
    """``reduce`` of the whole log: of its last compaction (``before`` a batch, if given) and the batches since.

    Both are reduced already, so a single one of them is read as it is.
    """
    last = max((i for i in _complete(spark, path, "upto") if before is None or i < before), default=-1)
    n_tables = (last >= 0) + sum(i > last for i in _complete(spark, path, "batch_id"))
    rows = read_log(spark, path, schema, last).drop("batch_id")
    if last >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/upto={last}"))
    return rows if n_tables == 1 else reduce(rows)


def log_batch(batch: DataFrame, batch_id: int, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame],
              compact_every: int = COMPACT_EVERY) -> None:
    """Write the reduced batch to the log, and the reduced log after every ``compact_every`` batches.

    Both are written with overwrite: a batch that is run again replaces its own, possibly
    partial, output. ``reduce`` must give the same rows when it is applied in steps.
    """
    reduce(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        reduced_log(batch.sparkSession, path, schema, reduce, batch_id).write.mode("overwrite").parquet(
            f"{path}/upto={batch_id}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
