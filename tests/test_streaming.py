"""Streaming jobs: a stop and restart gives the same final tables as the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from regionstats.plans import rates
from regionstats.sources import offences as off
from regionstats.sources.cases import case_snapshot
from regionstats.sources.tables import CASE_REPORTS, OFFENCE_COUNTS, POPULATION_COUNTS
from regionstats.streaming import boundaries as sb
from regionstats.streaming import cases as sc
from regionstats.streaming import offences as so
from regionstats.streaming import rates as sr
from regionstats.streaming.common import read_stream, run_to_end


def _data_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rate_totals_survive_restart(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{d}/offence_counts.parquet")
    pop = spark.read.parquet(f"{d}/population_counts.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    src_a, src_b = os.path.join(work, "in_a"), os.path.join(work, "in_b")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(src_a)
    second.repartition(3).write.parquet(src_b)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "rates")

    def run():
        stream = read_stream(spark, inbox, OFFENCE_COUNTS, max_files_per_trigger=1)
        run_to_end(so.start_rate_totals(stream, pop, out, ckpt))

    for f in _data_files(src_a):
        os.rename(os.path.join(src_a, f), os.path.join(inbox, "a-" + f))
    run()
    for f in _data_files(src_b):
        os.rename(os.path.join(src_b, f), os.path.join(inbox, "b-" + f))
    run()
    want = _rows(rates.regional_rates(raw, pop))
    assert _rows(spark.read.parquet(out)) == want


def test_live_rates_follow_both_streams_over_restarts(spark):
    """Counts and people are made up for the test."""
    work = tempfile.mkdtemp(prefix="stream-")
    inboxes = {"offences": OFFENCE_COUNTS, "people": POPULATION_COUNTS}
    for name in inboxes:
        os.makedirs(os.path.join(work, name))

    def arrive(name, *rows):
        made = spark.createDataFrame([tuple(r.get(f.name) for f in inboxes[name].fields) for r in rows], inboxes[name])
        made.coalesce(1).write.mode("append").parquet(os.path.join(work, name))

    def fact(state, date, crimes):
        return {"state": state, "district": "All", "category": "assault", "type": "all", "date": date, "crimes": crimes}

    def people(row_no, state, date, population):
        return {"row_no": row_no, "state": state, "date": date, "sex": "both", "age": "overall", "ethnicity": "overall",
                "population": population}

    def run():
        offences, population = (read_stream(spark, os.path.join(work, name), schema, 1) for name, schema in inboxes.items())
        run_to_end(sr.start_live_rates(offences, population, os.path.join(work, "rates"), os.path.join(work, "ckpt")))
        return _rows(sr.current_rates(spark, os.path.join(work, "rates")))

    assert _rows(sr.current_rates(spark, os.path.join(work, "rates"))) == []
    arrive("offences", fact("A", "2016-01-01", 30), fact("A", "2016-01-01", None), fact("Veloria", "2016-01-01", 9), fact("A", "2016", 5))
    assert run() == [("A", 2016, 30, None)]
    arrive("people", people(5, "A", "2016-01-01", 10.0), people(1, "B", "2016-01-01", 1.0))
    assert run() == [("A", 2016, 30, 30.0)]
    arrive("people", people(4, "A", "2016-02-01", 1.0))
    arrive("offences", fact("A", "2016-01-01", 30), fact("B", "2016-05-01", 1), fact("A", "2015-01-01", 2))
    assert run() == run() == [("A", 2015, 2, None), ("A", 2016, 60, 60.0), ("B", 2016, 1, 10.0)]
    arrive("people", people(6, "A", "2016-01-01", 20.0), people(7, "B", "2016-01-01", None))
    assert run() == [("A", 2015, 2, None), ("A", 2016, 60, 30.0), ("B", 2016, 1, None)]
    # a batch that was stopped while it wrote its table is left out until it has been run again
    os.makedirs(os.path.join(work, "rates", "batch_id=99"))
    assert len(_rows(sr.current_rates(spark, os.path.join(work, "rates")))) == 3
    offences, population = (spark.read.schema(schema).parquet(os.path.join(work, name)) for name, schema in inboxes.items())
    assert run() == _rows(rates.rates_all_years(offences, population))


def test_current_tables_match_batch_after_replay(spark, data_root):
    d = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    raw = spark.read.parquet(f"{d}/offence_counts.parquet")
    inbox = os.path.join(work, "offences")
    raw.repartition(4).write.parquet(inbox)
    log, quarantine = os.path.join(work, "log"), os.path.join(work, "quarantine")
    for q in so.start_current(read_stream(spark, inbox, OFFENCE_COUNTS, 2), log, quarantine,
                              os.path.join(work, "ckpt")):
        run_to_end(q)
    want = _rows(off.current_offences(off.typed_offences(raw)))
    assert _rows(so.current_table(spark, log)) == want
    # a second copy of every batch (a replay from another checkpoint) changes nothing
    for q in so.start_current(read_stream(spark, inbox, OFFENCE_COUNTS), log + "_x",
                              quarantine + "_x", os.path.join(work, "ckpt2")):
        run_to_end(q)
    both = so.current_table(spark, log).unionByName(so.current_table(spark, log + "_x"))
    assert _rows(off.current_offences(both)) == want
    bad = so.quarantine_table(spark, quarantine)
    assert bad.count() + off.typed_offences(raw).count() == raw.count()

    reports = spark.read.parquet(f"{d}/case_reports.parquet")
    cin = os.path.join(work, "cases")
    reports.repartition(3).write.parquet(cin)
    clog = os.path.join(work, "clog")
    run_to_end(sc.start_snapshot(read_stream(spark, cin, CASE_REPORTS, 1), clog,
                                 os.path.join(work, "cckpt")))
    assert _rows(sc.snapshot_table(spark, clog)) == _rows(case_snapshot(reports))


def test_boundary_stream_keeps_one_copy(spark, data_root):
    from regionstats.sources.boundaries import boundary_features
    from regionstats.sources.tables import BOUNDARY_DOCS
    d = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{d}/boundary_docs.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(work, "docs")
    docs.write.parquet(inbox)
    feats = os.path.join(work, "features")
    run_to_end(sb.start_features(read_stream(spark, inbox, BOUNDARY_DOCS), feats,
                                 os.path.join(work, "q"), os.path.join(work, "ckpt")))
    # the same documents land again and are processed again
    docs.write.mode("append").parquet(inbox)
    run_to_end(sb.start_features(read_stream(spark, inbox, BOUNDARY_DOCS), feats,
                                 os.path.join(work, "q"), os.path.join(work, "ckpt")))
    got = sb.feature_table(spark, feats)
    cols = ["doc_id", "object_name", "feature_index", "geometry_type"]
    assert _rows(got.select(*cols)) == _rows(boundary_features(docs).select(*cols))


def test_compacted_logs_survive_stop_and_restart(spark, data_root):
    """Four batches, a stop after two and a compaction every second one: the same rows as the batch jobs."""
    d = f"{data_root}/sf0.001"
    offences = spark.read.parquet(f"{d}/offence_counts.parquet")
    # made up for this test: assaults reported again long after their year was closed
    again = offences.filter("district = 'All' AND type = 'all' AND category = 'assault'")
    offences = offences.unionByName(again.withColumn("loaded_at", F.expr("TIMESTAMP_NTZ '2099-01-01 00:00:00'")))
    reports = spark.read.parquet(f"{d}/case_reports.parquet")
    work = tempfile.mkdtemp(prefix="stream-")

    def path(name):
        return os.path.join(work, name)

    for half in offences.randomSplit([0.5, 0.5], seed=3):
        half.repartition(2).write.mode("append").parquet(path("offences"))
        for q in so.start_current(read_stream(spark, path("offences"), OFFENCE_COUNTS, 1), path("log"),
                                  path("bad"), path("ckpt"), compact_every=2):
            run_to_end(q)
        for q in so.start_late_rows(read_stream(spark, path("offences"), OFFENCE_COUNTS, 1), path("totals"),
                                    path("late"), path("late_ckpt")):
            run_to_end(q)
    assert {"upto=1", "upto=3", "batch_id=3"} <= set(os.listdir(path("log")))
    want = _rows(off.current_offences(off.typed_offences(offences)))
    assert _rows(so.current_table(spark, path("log"))) == want
    assert so.quarantine_table(spark, path("bad")).count() == off.quarantined_offences(offences).count()
    # the reduced log alone holds the table: readers need no batch before it
    assert _rows(spark.read.schema(so.CURRENT_SCHEMA).parquet(path("log/upto=3"))) == want

    totals = spark.read.parquet(path("totals"))
    late = spark.read.parquet(path("late"))
    assert _rows(late.groupBy("state", late.year.cast("int")).count()) == _rows(
        totals.filter("n_late > 0").select("state", "year", "n_late"))
    assert late.count() > 0

    for half in reports.randomSplit([0.5, 0.5], seed=3):
        half.repartition(2).write.mode("append").parquet(path("reports"))
        run_to_end(sc.start_snapshot(read_stream(spark, path("reports"), CASE_REPORTS, 1), path("cases"),
                                     path("case_ckpt"), compact_every=3))
    assert _rows(sc.snapshot_table(spark, path("cases"))) == _rows(case_snapshot(reports))
