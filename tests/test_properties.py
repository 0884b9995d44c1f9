"""Property tests on small generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regionstats.functions.classify import threshold_index
from regionstats.operators.latest import latest_by_key
from regionstats.operators.lookups import lookup_last, without_match

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", "d", None])


@SETTINGS
@given(left=st.lists(keys, max_size=12),
       right=st.lists(st.tuples(keys, st.integers(0, 5), st.floats(-5, 5) | st.none()),
                      max_size=12))
def test_lookup_keeps_left_rows_and_partitions(spark, left, right):
    ldf = spark.createDataFrame([(k,) for k in left], "k string")
    rdf = spark.createDataFrame([(k, i, float(i), v) for i, (k, _, v) in enumerate(right)],
                                "k string, seq long, seqd double, v double")
    out = lookup_last(ldf, rdf, "k", "k", "v", order_by=["seq"])
    assert out.count() == len(left)
    missing = without_match(ldf, rdf, "k", "k").count()
    matched = ldf.join(rdf.select("k").distinct(), "k", "left_semi").count()
    assert missing + matched == len(left)


@SETTINGS
@given(values=st.lists(st.floats(-100, 200, allow_nan=False), min_size=1, max_size=15))
def test_classes_never_fall(spark, values):
    df = spark.createDataFrame([(v,) for v in sorted(values)], "x double")
    idx = [r.i for r in df.select(threshold_index("x", (25, 40, 80)).alias("i"))
           .orderBy("x").collect()]
    assert idx == sorted(idx)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 3),
                               st.integers(0, 9) | st.none()), min_size=1, max_size=20),
       parts=st.integers(1, 5))
def test_latest_rows_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t long, v long")
    a = sorted(map(tuple, latest_by_key(df, ["k"], ["t", "v"]).collect()))
    b = sorted(map(tuple, latest_by_key(df.repartition(parts), ["k"], ["t", "v"]).collect()))
    c = sorted(map(tuple, latest_by_key(df.unionByName(df), ["k"], ["t", "v"]).collect()))
    assert a == b == c
    want = {}
    for k, t, v in rows:
        cur = want.get(k)
        key = (t, -1 if v is None else v)
        if cur is None or key > (cur[0], -1 if cur[1] is None else cur[1]):
            want[k] = (t, v)
    assert a == sorted((k, t, v) for k, (t, v) in want.items())


@SETTINGS
@given(values=st.lists(st.tuples(st.floats(0, 50, allow_nan=False) | st.none(),
                                 st.text("abcXY ", min_size=1, max_size=4)),
                       min_size=1, max_size=25, unique_by=lambda t: t[1]))
def test_global_positions_match_a_sort(spark, values):
    from pyspark.sql import functions as F
    from regionstats.operators.ordering import global_positions
    df = spark.createDataFrame(values, "r double, s string")
    out = global_positions(df, [F.col("r").desc_nulls_last(), F.col("s").asc()], partitions=3)
    got = sorted((p, s) for p, s in out.select("position", "s").collect())
    srt = sorted(values, key=lambda t: (t[0] is None, -(t[0] or 0), t[1].encode()))
    assert got == [(i + 1, t[1]) for i, t in enumerate(srt)]
