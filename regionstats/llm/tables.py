"""Readers of the text tables: one Parquet dataset for each name in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, text, lang, source, n_chars)``"""
    return read_table(spark, tables_dir, "documents")


def spread_passages(text: str, count: int, chars: int) -> Column:
    """A column's texts if they have at most ``count * chars`` characters, else ``count`` passages spread evenly over them."""
    last = F.length(text) - chars
    starts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: (i * last / (count - 1)).cast("int") + 1)
    taken = F.array_join(F.transform(starts, lambda i: F.substring(text, i, F.lit(chars))), " ")
    return F.when(last > (count - 1) * chars, taken).otherwise(F.col(text))
