"""Jobs that write tables: what is written, what is set aside, and what a second run does."""

from __future__ import annotations

import datetime as dt

from regionstats.plans import exports, ingest, population, shapes, world_map
from regionstats.sources.csv import write_csv
from regionstats.sources.tables import BOUNDARY_DOCS, CASE_REPORTS, OFFENCE_COUNTS, POPULATION_COUNTS

OLD, NEW = dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1)


def offence(state, crimes, loaded_at=OLD, date="2016-01-01", district="All"):
    return ("o", state, district, "assault", "all", date, crimes, loaded_at)


def people(row_no, state, value, date="2016-01-01"):
    return (row_no, state, date, "both", "overall", "overall", value)


def test_rate_job_from_csv_writes_rates_and_row_counts(spark, tmp_path):
    # Made-up states with spaces, quotes, commas and line breaks.
    names = [' A "x", y\nz ', "B", ""]
    write_csv(spark.createDataFrame([*[offence(n, 5) for n in names], offence(None, 1), offence("B", 1, date="x"),
                                     offence("B", 9, district="D")], OFFENCE_COUNTS), str(tmp_path / "o"))
    write_csv(spark.createDataFrame([people(1, names[0], 1.0), people(2, names[0], 10.0), people(3, "B", None)],
                                    POPULATION_COUNTS), str(tmp_path / "p"))
    for _ in range(2):
        out = exports.run_rate_job_from_csv(spark, str(tmp_path / "o"), str(tmp_path / "p"), str(tmp_path / "out"), line_breaks=True)
        assert {tuple(r) for r in out.collect()} == {(names[0], 5, 5.0), ("B", 5, None), ("", 5, None)}
    counts = spark.read.option("header", True).csv(str(tmp_path / "out" / "row_counts")).collect()
    assert {int(r.n_rows) for r in counts if r.input == "population"} == {3}
    assert max(int(r.n_rows) for r in counts if r.input == "offences") == 6


def test_merges_keep_the_newest_row_of_each_key(spark, tmp_path):
    first = ingest.run_offence_merge(spark.createDataFrame([offence("A", 1), offence("B", 2)], OFFENCE_COUNTS),
                                     str(tmp_path / "1"))
    late = spark.createDataFrame([offence("A", 7, NEW)], OFFENCE_COUNTS)
    second = ingest.run_offence_merge(late, str(tmp_path / "2"), first)
    again = ingest.run_offence_merge(late, str(tmp_path / "3"), second)
    assert {(r.state, r.crimes) for r in second.collect()} == {("A", 7), ("B", 2)}
    assert sorted(second.collect()) == sorted(again.collect())


def test_case_merge_and_age_of_the_weekly_baseline(spark, tmp_path):
    def report(day, confirmed, received=OLD):
        return ("A", day, confirmed, 0, 0, 0, 100_000, received)

    days = [dt.date(2020, 3, 1), dt.date(2020, 3, 8), dt.date(2020, 4, 30)]
    first = ingest.run_case_merge(spark.createDataFrame([report(days[0], 1), report(days[1], 5)], CASE_REPORTS),
                                  str(tmp_path / "1"))
    merged = ingest.run_case_merge(spark.createDataFrame([report(days[1], 11, NEW), report(days[2], 99)], CASE_REPORTS),
                                   str(tmp_path / "2"), first)
    weekly = {r.report_date: r.new_confirmed for r in world_map.case_weekly_rates(merged).collect()}
    assert weekly == {days[0]: None, days[1]: 10, days[2]: None}


def test_population_gaps_use_known_years_outside_the_range(spark, tmp_path):
    raw = spark.createDataFrame([people(1, "A", 10.0, "2010-01-01"), people(2, "A", 20.0, "2020-01-01"),
                                 people(3, "A", 1.0, "bad")], POPULATION_COUNTS)
    current = ingest.run_population_current(raw, str(tmp_path / "t"), str(tmp_path / "q"))
    assert [(r.row_no, r.reason) for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [(3, "bad_date")]
    filled = {r.year: r.people for r in population.population_gap_fill(current, 2012, 2021).collect()}
    assert len(filled) == 10 and filled[2015] == 15_000.0 and filled[2021] is None


def test_boundary_features_set_aside_what_they_cannot_hold(spark, tmp_path):
    good = ('{"type":"Topology","arcs":[[[0,0],[1,0],[1,1],[0,0]]],"objects":{"adm0":{"type":"GeometryCollection",'
            '"geometries":[{"type":"Polygon","arcs":[[0]]},{"type":"Point"}]}}}')
    docs = spark.createDataFrame([(1, "a", good), (2, "b", "{broken"), (3, "c", None)], BOUNDARY_DOCS)
    out = shapes.run_boundary_features(docs, str(tmp_path))
    assert [(r.doc_id, r.feature_index) for r in out.collect()] == [(1, 0)]
    bad = spark.read.parquet(str(tmp_path / "quarantine" / "documents")).collect()
    assert {(r.doc_id, r.reason) for r in bad} == {(2, "invalid_json"), (3, "invalid_json")}
    assert [r.geometry_type for r in spark.read.parquet(str(tmp_path / "quarantine" / "geometries")).collect()] == ["Point"]
    report = shapes.run_boundary_integrity(docs, str(tmp_path / "report"))
    assert {r.doc_id: r.valid_json for r in report.collect()} == {1: True, 2: False, 3: False}
