"""Every job that SQL can state is compared with its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from regionstats.plans import audits, exports, ingest, offence_series, rates, world_map
from regionstats.streaming import offences as stream_offences
from regionstats.streaming import rates as stream_rates
from tests.compare import assert_same

CASES = {
    "regional_rates_written": (exports.regional_rates_from_tables, rates.REGIONAL_RATES_SQL),
    "district_rates": (rates.district_rates_from_tables, rates.DISTRICT_RATES_SQL),
    "rebuilt_subtotals": (offence_series.rebuilt_subtotals_from_tables, offence_series.REBUILT_SUBTOTALS_SQL),
    "offence_vintages": (offence_series.offence_vintages_from_tables, offence_series.OFFENCE_VINTAGES_SQL),
    "offence_outliers": (offence_series.offence_outliers_from_tables, offence_series.OFFENCE_OUTLIERS_SQL),
    "regional_rates": (rates.regional_rates_from_tables, rates.REGIONAL_RATES_SQL),
    "filter_funnel": (rates.filter_funnel_from_tables, rates.FILTER_FUNNEL_SQL),
    "rate_ranking": (rates.rate_ranking_from_tables, rates.RATE_RANKING_SQL),
    "measure_extent": (rates.measure_extent_from_tables, rates.MEASURE_EXTENT_SQL),
    "rates_all_years": (rates.rates_all_years_from_tables, rates.RATES_ALL_YEARS_SQL),
    "rates_by_category": (rates.rates_by_category_from_tables, rates.RATES_BY_CATEGORY_SQL),
    "rate_change_year_over_year": (rates.rate_change_year_over_year_from_tables,
                                   rates.RATE_CHANGE_YEAR_OVER_YEAR_SQL),
    "banded_rates_history": (rates.banded_rates_history_from_tables,
                             rates.BANDED_RATES_HISTORY_SQL),
    "national_rate_comparison": (rates.national_rate_comparison_from_tables,
                                 rates.NATIONAL_RATE_COMPARISON_SQL),
    "district_totals": (rates.district_totals_from_tables, rates.DISTRICT_TOTALS_SQL),
    "offence_type_mix": (rates.offence_type_mix_from_tables, rates.OFFENCE_TYPE_MIX_SQL),
    "population_coverage": (rates.population_coverage_from_tables,
                            rates.POPULATION_COVERAGE_SQL),
    "distinct_dimension_values": (audits.distinct_dimension_values_from_tables,
                                  audits.DISTINCT_DIMENSION_VALUES_SQL),
    "date_text_audit": (audits.date_text_audit_from_tables, audits.DATE_TEXT_AUDIT_SQL),
    "subtotal_consistency": (audits.subtotal_consistency_from_tables,
                             audits.SUBTOTAL_CONSISTENCY_SQL),
    "national_reconciliation": (audits.national_reconciliation_from_tables,
                                audits.NATIONAL_RECONCILIATION_SQL),
    "population_margin_check": (audits.population_margin_check_from_tables,
                                audits.POPULATION_MARGIN_CHECK_SQL),
    "population_revisions": (audits.population_revisions_from_tables,
                             audits.POPULATION_REVISIONS_SQL),
    "offence_ingest": (ingest.offence_ingest_from_tables, ingest.OFFENCE_INGEST_SQL),
    "offence_current": (ingest.offence_current_from_tables, ingest.OFFENCE_CURRENT_SQL),
    "population_current": (ingest.population_current_from_tables,
                           ingest.POPULATION_CURRENT_SQL),
    "case_snapshot": (ingest.case_snapshot_from_tables, ingest.CASE_SNAPSHOT_SQL),
    "case_daily_changes": (world_map.case_daily_changes_from_tables,
                           world_map.CASE_DAILY_CHANGES_SQL),
    "case_rate_history": (world_map.case_rate_history_from_tables,
                          world_map.CASE_RATE_HISTORY_SQL),
    "rates_csv_roundtrip": (exports.rates_csv_roundtrip_from_tables, rates.REGIONAL_RATES_SQL),
    "gazetteer_csv_roundtrip": (exports.gazetteer_csv_roundtrip_from_tables,
                                "SELECT country, latitude, longitude, name FROM gazetteer"),
    "offence_stream_totals": (stream_offences.offence_stream_totals_from_tables,
                              rates.REGIONAL_RATES_SQL),
    "live_rates": (stream_rates.live_rates_from_tables, rates.RATES_ALL_YEARS_SQL),
    "offence_stream_late_rows": (stream_offences.offence_stream_late_rows_from_tables,
                                 stream_offences.LATE_ROWS_SQL),
    "offence_stream_current": (stream_offences.offence_stream_current_from_tables,
                               ingest.OFFENCE_CURRENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, tables_dir), sql, tables_dir)
