"""Global positions 1..n over a total order, without gathering rows into one task.

Rows are range-partitioned on the order (Spark samples the bounds), each
partition is frozen as a written table under the session's shared folder so
that its bounds cannot change between the two uses below, rows are numbered
inside their partition, and every partition's offset is the running count of
the partitions before it: a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionstats.session import new_work_dir


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order``, which must be total."""
    spark = df.sparkSession
    path = new_work_dir(spark, "global_positions")
    # Without a stated count, adaptive execution sizes the range partitions
    # from the data, so a small input does not become many empty files.
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    (ranged
       .withColumn("_part", F.spark_partition_id())
       .write.parquet(path))
    frozen = spark.read.parquet(path)
    local = frozen.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    out = local.join(offsets, "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset")
