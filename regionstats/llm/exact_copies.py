"""Exact copies of texts, found by radix partitioning from the first byte on.

All texts start in one group. A round takes the next bytes of every text as a digit and
splits each group by it. Texts left alone are unique; texts that end in the same
group are equal. Texts are only ever compared byte by byte, never by a digest.

Most texts are alone after the first digit, so later rounds move only the rest of
copies and of texts that begin alike. Digits grow eightfold, which keeps the number
of rounds logarithmic in the length of the longest copy. A group's size is counted
before the shuffle, so a text with very many copies is one row from each task. Texts
meet the sizes of their groups by a hash join, which moves every text once and sorts none;
adaptive execution splits a group that is much larger than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.tables import documents
from regionstats.session import Workspace

FIRST_DIGIT = 64
GROWTH = 8
WHOLE = 2**31 - 1

#: The same result from a plain grouping of whole texts.
EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM d WINDOW same AS (PARTITION BY t)
"""


def evenly_spaced(text: Column | str) -> Column:
    """``text`` with every run of ASCII white space as one space; empty for a null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, first_digit: int = FIRST_DIGIT) -> DataFrame:
    """Every row of ``docs`` without its ``text``, and three more columns: ``keep_id, group_size, kept``.

    Texts are equal if they are once runs of ASCII white space count as one space; a null text
    is an empty one. Of equal texts the row with the least ``doc_id`` stays, null ids last;
    of rows that repeat that id too, one stays. ``keep_id`` is the id of the row that stays.
    Columns that already have one of the three names are replaced.
    """
    new = ("keep_id", "group_size", "kept")
    others = [c for c in docs.columns if c != "text" and c not in new]
    work = Workspace(docs.sparkSession, "exact_copies")
    left = docs.select(F.struct(*others).alias("row"), F.lit(0).cast("long").alias("group"),
                       evenly_spaced("text").cast("binary").alias("bytes"))
    width, rounds = first_digit, []
    while True:
        cut = left.select("*", F.substring("bytes", 1, width).alias("digit"))
        groups = cut.groupBy("group", "digit").agg(F.count("*").alias("size")).filter("size > 1")
        groups = work.save(groups.withColumn("next", F.monotonically_increasing_id()), "groups")
        goes_on = F.octet_length("digit") == width
        rest = F.when(F.col("next").isNotNull() & goes_on, F.substring("bytes", width + 1, WHOLE))
        split = work.save(cut.join(groups.hint("shuffle_hash"), ["group", "digit"], "left").select(
            "row", "next", "size", F.monotonically_increasing_id().alias("place"), rest.alias("bytes")), "rows")
        rounds.append(split.filter("bytes IS NULL").select(
            "row", F.when(F.col("next").isNotNull(), F.struct(F.lit(width).alias("width"), "next")).alias("group"),
            "size", "place"))
        if groups.filter(goes_on).isEmpty():
            break
        left = split.filter("bytes IS NOT NULL").select("row", F.col("next").alias("group"), "bytes")
        width *= GROWTH

    rows = reduce(DataFrame.unionByName, rounds)
    order = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("id"), "place")
    firsts = work.save(rows.filter("group IS NOT NULL").groupBy("group").agg(F.min(order).alias("first")), "firsts")
    return work.finish(rows.join(firsts, "group", "left").select(
        *(F.col("row").getField(c).alias(c) for c in others),
        F.when(F.col("group").isNull(), F.col("row.doc_id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group").isNull() | (F.col("place") == F.col("first.place"))).alias("kept")))


def exact_copies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, and the SHA-256 of its evenly spaced text."""
    docs = documents(spark, tables_dir).select("doc_id", "text", F.sha2(evenly_spaced("text"), 256).alias("text_sha256"))
    return exact_copies(docs).select(F.col("doc_id").cast("long"), F.col("keep_id").cast("long"), "group_size", "kept",
                                     "text_sha256")
