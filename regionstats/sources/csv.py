"""CSV folders: write with a header, read back with declared types.

Spark writes a folder of part files. Null is written as an empty unquoted
field and the empty string as ``""``, so both survive a round trip; no
``NA``-style text is ever taken as missing unless the caller names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMON = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {**COMMON, "emptyValue": '""', "nullValue": "",
                 # fields may hold line breaks, and then one task reads a whole file
                 "maxRecordsPerFile": 500_000}
#: An empty unquoted field takes the null marker, which no text equals; a quoted one is the empty text.
READ_OPTIONS = {**COMMON, "emptyValue": "", "nullValue": "\x00"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header row, replacing earlier output by default.

    Spark's commit protocol only publishes finished output, so a re-run after a
    stop leaves exactly one copy.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_markers: tuple[str, ...] = (), line_breaks: bool = False) -> DataFrame:
    """Read a CSV folder with a header.

    Large files are split across tasks. Fields that hold line breaks need
    ``line_breaks``, which reads each file in one task.
    With a schema, fields are parsed to its types; without, types are
    inferred and integer columns widened to 64 bits. Only an empty unquoted
    field is missing, plus any ``null_markers`` the caller names.
    """
    reader = spark.read.options(**READ_OPTIONS, multiLine=line_breaks).option("mode", "FAILFAST")
    if null_markers:
        if len(null_markers) > 1:
            raise ValueError("Spark's CSV reader takes one null marker")
        reader = reader.option("nullValue", null_markers[0])
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            df = df.withColumn(f.name, df[f.name].cast("long"))
    return df


def read_csv_typed(spark: SparkSession, path: str, numeric: dict[str, str], line_breaks: bool = False) -> DataFrame:
    """Read every field as text, then cast the listed fields, null where a cast fails; ``line_breaks`` as above."""
    df = spark.read.options(**READ_OPTIONS, multiLine=line_breaks).csv(path)
    for name, typ in numeric.items():
        df = df.withColumn(name, df[name].try_cast(typ))
    return df
