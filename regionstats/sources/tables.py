"""Declared schemas of the input tables and a reader over a folder of them.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reading with a declared schema keeps types stable when a file was written by
another tool, and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFENCE_COUNTS = T.StructType([
    T.StructField("office", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("crimes", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

POPULATION_COUNTS = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("population", T.DoubleType()),
])

DISTRICT_POPULATION = T.StructType([
    *POPULATION_COUNTS.fields[:2],
    T.StructField("district", T.StringType()),
    *POPULATION_COUNTS.fields[2:],
])

BOUNDARY_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("name", T.StringType()),
])

LABEL_ANCHORS = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CASE_REPORTS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("active", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

GAZETTEER = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "offence_counts": OFFENCE_COUNTS,
    "population_counts": POPULATION_COUNTS,
    "district_population": DISTRICT_POPULATION,
    "boundary_docs": BOUNDARY_DOCS,
    "name_aliases": NAME_ALIASES,
    "label_anchors": LABEL_ANCHORS,
    "case_reports": CASE_REPORTS,
    "gazetteer": GAZETTEER,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder; each table is defined once per object."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def offence_counts(self) -> DataFrame:
        return self.read("offence_counts")

    @cached_property
    def population_counts(self) -> DataFrame:
        return self.read("population_counts")

    @cached_property
    def district_population(self) -> DataFrame:
        return self.read("district_population")

    @cached_property
    def boundary_docs(self) -> DataFrame:
        return self.read("boundary_docs")

    @cached_property
    def name_aliases(self) -> DataFrame:
        return self.read("name_aliases")

    @cached_property
    def label_anchors(self) -> DataFrame:
        return self.read("label_anchors")

    @cached_property
    def case_reports(self) -> DataFrame:
        return self.read("case_reports")

    @cached_property
    def gazetteer(self) -> DataFrame:
        return self.read("gazetteer")
