"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "regionstats", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can read and write: the session's checkpoint dir.

    On a cluster this must be set (``spark.checkpoint.dir``) to shared storage.
    Only a local session without one gets a fresh folder of its own, which is
    also registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write intermediate tables")
    path = tempfile.mkdtemp(prefix="regionstats-")
    sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), name, uuid.uuid4().hex)


class Workspace:
    """Tables that one run of a job writes to the shared folder and reads back.

    A saved table cuts the lineage: work lost with an executor is redone from
    the table, not from the start. ``drop`` and ``finish`` remove tables of
    this run once nothing reads them any more; nothing else is ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self._saved: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        name = f"{len(self._saved)}_{name}"
        df.write.parquet(f"{self.path}/{name}")
        self._saved.append(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self) -> None:
        """Remove every table saved so far."""
        for name in self._saved:
            self._remove(name)

    def finish(self, df: DataFrame, name: str = "result") -> DataFrame:
        """Save the last table of the job and remove those that led to it."""
        before = list(self._saved)
        out = self.save(df, name)
        for old in before:
            self._remove(old)
        return out

    def _remove(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        conf = self.spark._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
