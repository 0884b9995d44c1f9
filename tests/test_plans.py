"""Physical plans: filters reach the scan, documents are parsed once, no Python per row."""

from __future__ import annotations

import re

import pytest

from regionstats.plans import audits, rates, shapes, state_map, world_map
from regionstats.sources import boundaries
from regionstats.sources.tables import Tables


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_and_slices_are_pushed_to_the_scan(spark, data_root):
    plan = _plan(rates.regional_rates_from_tables(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(date,2016-01-01)" in plan
    assert "LessThanOrEqual(date,2016-12-31)" in plan
    assert "EqualTo(district,All)" in plan and "EqualTo(type,all)" in plan


def test_funnel_scans_once(spark, data_root):
    plan = _plan(rates.filter_funnel_from_tables(spark, f"{data_root}/sf0.01"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_documents_parsed_once_per_branch(spark, data_root):
    plan = _plan(boundaries.boundary_features(Tables(spark, f"{data_root}/sf0.01").boundary_docs))
    assert plan.count("from_json(StructField(type,") == 1


@pytest.mark.parametrize("job", [
    rates.regional_rates_from_tables, audits.subtotal_consistency_from_tables,
    state_map.banded_regions_from_tables, world_map.world_boundary_vertices_from_tables,
    shapes.feature_areas_from_tables])
def test_no_python_in_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [shapes.ring_vertices_from_tables, state_map.state_boundary_vertices_from_tables])
def test_rings_read_parsed_documents(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "boundary_docs.parquet" not in plan and "from_json(StructField(type," not in plan


@pytest.mark.parametrize("job", [rates.rate_change_year_over_year_from_tables, rates.banded_rates_history_from_tables])
def test_yearly_changes_read_the_facts_once(spark, data_root, job):
    assert len(re.findall(r"^Location: .*offence_counts", _plan(job(spark, f"{data_root}/sf0.001")), re.M)) == 1
