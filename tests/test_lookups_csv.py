"""Lookups keep left rows and resolve duplicate keys; CSV folders round-trip."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from regionstats.operators import filters, lookups
from regionstats.plans.ingest import run_offence_ingest
from regionstats.sources.offences import write_typed_offences
from regionstats.sources.csv import read_csv, read_csv_typed, write_csv


def test_lookup_last_takes_greatest_order(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    right = spark.createDataFrame([("a", 1, 10.0), ("a", 2, None), ("b", 1, 5.0),
                                   (None, 9, 1.0)], "k string, seq int, v double")
    out = lookups.lookup_last(left, right, "k", "k", "v", order_by=["seq"])
    got = sorted((r.k or "", r.v) for r in out.collect())
    assert got == [("", None), ("a", None), ("a", None), ("b", 5.0)]


def test_lookup_fields_rejects_duplicate_keys(spark):
    left = spark.createDataFrame([("a",)], "k string")
    right = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(Exception, match="duplicate lookup key"):
        lookups.lookup_fields(left, right, "k", "k", ["v"]).collect()


def test_without_match_and_not_equal_keep_nulls(spark):
    df = spark.createDataFrame([("X",), ("Y",), (None,)], "s string")
    kept = filters.filter_not_equal(df, "s", "X").collect()
    assert sorted((r.s or "") for r in kept) == ["", "Y"]
    right = spark.createDataFrame([("Y",)], "s string")
    gaps = lookups.without_match(df, right, "s", "s").collect()
    assert sorted((r.s or "") for r in gaps) == ["", "X"]


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # made-up rows for the test: a code 'NA', quotes, commas, accents and nulls
    rows = [("NA", 1.5, None, 'Korea, "South"'), ("CI", None, 2.0, "C?te d'Ivoire"),
            ("ZZ", 0.0, 0.0, "Zilitéfi")]
    df = spark.createDataFrame(rows, "country string, latitude double, longitude double, "
                                     "name string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, "country string, latitude double, longitude double, name string")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    inferred = read_csv(spark, path)
    assert inferred.filter(F.col("country") == "NA").count() == 1


def test_csv_round_trip_keeps_odd_text(spark):
    # made-up texts for the test: spaces at the ends, empty text, quotes, backslashes and line breaks
    rows = [(1, " X "), (2, ""), (3, None), (4, 'a "b" \\ c'), (5, "two\nlines"), (6, "tab\t")]
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.createDataFrame(rows, "i int, t string"), path)
    assert sorted(map(tuple, read_csv(spark, path, "i int, t string", line_breaks=True).collect())) == rows


def test_large_csv_files_are_read_in_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.range(200_000).selectExpr("id", "concat('\"', id, ', \"') AS t").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        back = read_csv(spark, path, "id long, t string")
        assert back.select(F.spark_partition_id()).distinct().count() > 4
        assert back.filter("t = concat('\"', id, ', \"')").count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_typed_csv_gives_null_where_a_cast_fails(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.createDataFrame([("NA", "1.5"), ("B", "north"), ("C", None), ("D", "")], "country string, latitude string"), path)
    back = read_csv_typed(spark, path, {"latitude": "double"})
    assert back.dtypes == [("country", "string"), ("latitude", "double")]
    assert sorted(map(tuple, back.collect())) == [("B", None), ("C", None), ("D", None), ("NA", 1.5)]


def test_late_batch_adds_to_its_year(spark):
    path = tempfile.mkdtemp(prefix="typed-") + "/table"
    rows = lambda *x: spark.createDataFrame(x, "state string, crimes long, year int")
    write_typed_offences(rows(("A", 1, 2016), ("A", 2, 2015)), path)
    write_typed_offences(rows(("B", 3, 2016)), path, "late")
    write_typed_offences(rows(("B", 3, 2016)), path, "late")
    read = lambda: sorted((r.state, r.crimes, r.year) for r in spark.read.parquet(path).collect())
    assert read() == [("A", 1, 2016), ("A", 2, 2015), ("B", 3, 2016)]
    write_typed_offences(rows(("A", 4, 2016)), path)
    assert read() == [("A", 4, 2016), ("B", 3, 2016)]


def test_offence_ingest_writes_table_and_quarantine(spark):
    columns = ("office string, state string, district string, category string, type string, date string, crimes long, "
               "loaded_at timestamp_ntz")
    row = lambda state, date: ("o", state, "d", "fraud", "all", date, 1, None)
    raw = spark.createDataFrame([row("A", "2016-01-01"), row(None, "2016-01-01"), row("A", "2016/01/01")], columns)
    path = tempfile.mkdtemp(prefix="ingest-")
    for load in ("full", "late", "late"):
        table = run_offence_ingest(raw, f"{path}/typed", f"{path}/quarantine", load)
    assert [(r.state, r.year) for r in table.collect()] == [("A", 2016)] * 2
    left_out = spark.read.parquet(f"{path}/quarantine").collect()
    assert len(left_out) == 4 and all(r.reason for r in left_out)
