"""What jobs shuffle, write and hold at once, so that they keep pace with larger tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.operators import interior
from regionstats.plans import audits, offence_series, published_maps, topology
from regionstats.plans.ingest import offence_current
from regionstats.plans.shapes import Shapes
from regionstats.sources.csv import write_csv
from regionstats.sources.offences import typed_offences, write_typed_offences
from regionstats.sources.tables import OFFENCE_COUNTS, Tables
from regionstats.streaming.common import log_batch, reduced_log
from regionstats.streaming.offences import CURRENT_SCHEMA


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


def test_points_of_shared_borders_are_kept_once(spark, tables_dir):
    uses = topology.arc_uses(Shapes(Tables(spark, tables_dir).boundary_docs, reused=True))
    arcs = topology.shared_arcs(uses)
    assert "Exchange" not in plan(arcs)
    assert uses.filter("points IS NOT NULL").count() == arcs.count() == uses.select("doc_id", "arc").distinct().count() < uses.count()


def test_ordinary_shapes_need_no_search_for_an_inner_point(monkeypatch):
    monkeypatch.setattr(interior, "_some_inside", None)
    square = np.array([(0, 0, 4, 0), (4, 0, 4, 4), (4, 4, 0, 4), (0, 4, 0, 0)], float)
    assert interior.deepest_point(square) == (2, 2, 2)


def test_geojson_takes_whole_shapes_from_their_documents(spark, tables_dir, tmp_path, monkeypatch):
    shapes = Shapes(Tables(spark, tables_dir).boundary_docs, "adm1", reused=True)
    banded = shapes.features.select("doc_id", "feature_index", F.lit("x").alias("state"), F.lit(1.0).alias("crimes_per_10k_population"),
                                    F.lit("x").alias("crime_band"), F.lit("x").alias("band_colour"))
    monkeypatch.setattr(Shapes, "ring_vertices", None)
    published_maps.write_state_geojson(shapes, banded, f"{tmp_path}/map")
    got = published_maps.read_state_geojson(spark, f"{tmp_path}/map")
    assert got.filter("coordinates IS NOT NULL").count() == shapes.polygons().count() > 0


def test_subtotals_of_states_shuffle_the_rows_once(spark, tables_dir):
    current = offence_current(Tables(spark, tables_dir).offence_counts, offence_series.STATE_YEAR)
    assert plan(current.groupBy("state", "district", "category", "type", "year").sum("crimes")).count("Exchange") == 1


def test_subtotal_check_shuffles_the_rows_once(spark, tables_dir):
    assert plan(audits.subtotal_consistency_from_tables(spark, tables_dir)).count("Exchange") == 1


def test_outliers_shuffle_the_rows_once(spark, tables_dir):
    assert plan(offence_series.offence_outliers_from_tables(spark, tables_dir)).count("Exchange") == 1


def test_outliers_of_series_with_null_keys_and_repeated_rows(spark):
    def row(office, month, crimes, loaded=1):
        return office, "s", None, "c", "t", f"2016-{month:02d}-01", crimes, datetime(2017, 1, loaded)

    flat = [row(office, month, 10) for office in (None, "", "o") for month in range(1, 8)]
    raw = [*flat, *flat, row(None, 8, 99), row(None, 8, 99), row("", 8, 99), row("", 8, None, 2), row("o", 8, 10), row("o", 8, 99, 2)]
    current = offence_current(spark.createDataFrame(raw, OFFENCE_COUNTS), offence_series.SERIES)
    found = offence_series.offence_outliers(current).select("office", "district", "crimes", "median", "mad").collect()
    assert sorted(map(tuple, found), key=str) == [("o", None, 99, 10.0, 0.0), (None, None, 99, 10.0, 0.0)]


def test_csv_files_stay_small(spark, tmp_path):
    write_csv(spark.range(0, 500_001, 1, 1), f"{tmp_path}/csv")
    assert len(list(Path(tmp_path, "csv").glob("*.csv"))) == 2


def test_a_task_writes_few_years(spark, tmp_path):
    rows = [("o", "s", "d", "c", "t", f"{2012 + i % 4}-01-01", i, None) for i in range(64)]
    write_typed_offences(typed_offences(spark.createDataFrame(rows, OFFENCE_COUNTS).repartition(8)), f"{tmp_path}/typed")
    assert len(list(Path(tmp_path).rglob("year=*/*.parquet"))) == 4


def test_current_rows_are_sorted_once_and_a_reduced_log_not_again(spark, tables_dir, tmp_path):
    current = offence_current(Tables(spark, tables_dir).offence_counts)
    assert plan(current).count("Sort [") == 1
    reduced = []

    def reduce(rows: DataFrame) -> DataFrame:
        reduced.append(rows)
        return rows

    for batch_id, times in ((0, 1), (1, 3)):
        log_batch(current.limit(5), batch_id, f"{tmp_path}/log", CURRENT_SCHEMA, reduce)
        assert reduced_log(spark, f"{tmp_path}/log", CURRENT_SCHEMA, reduce).count() == 5 * (batch_id + 1)
        assert len(reduced) == times


def test_sketches_of_a_state_are_made_in_one_task(spark, tables_dir):
    sketches = plan(audits.distinct_districts_approx_from_tables(spark, tables_dir)).partition("Exchange")[0]
    assert "partial_approx_count_distinct" in sketches
