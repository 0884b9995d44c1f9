"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("offence_counts", "population_counts", "boundary_docs", "name_aliases",
          "label_anchors", "case_reports", "gazetteer", "district_population")


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 6) -> None:
    got = Counter(normalise([tuple(r) for r in spark_df.collect()], digits))
    want = Counter(normalise(duck_rows(sql, tables_dir), digits))
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, (
        f"rows {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}")
