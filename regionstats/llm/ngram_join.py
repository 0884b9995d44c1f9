"""Exact similarity join of documents on the Jaccard index of their word n-grams.

All n-grams stand in one global order, rarest first. Two sets that reach the
threshold must share one of the first few n-grams of each (the prefix), which
gives the candidates. The order is then cut into fragments: for every candidate
pair the overlap is counted fragment by fragment and the partial counts are
summed. Nothing is estimated, so no link is lost.

Groups of copies are not expanded into pairs. Documents with equal sets form one
class. Among classes that share an n-gram, all are first compared with one of
them; only classes that are then still in different components are compared
with each other. The result is the same as that of all pairs.

The global order comes from a table of counters of fixed size (``ORDER_BITS``)
over all n-grams of all documents. Any order gives the right result; counting
only keeps common n-grams out of the prefixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.memory import frees_memory
from regionstats.llm.tables import documents
from regionstats.llm.words import SPACED_WORDS, combine, mix, word_batches
from regionstats.operators.graph import component_labels
from regionstats.session import Workspace

ORDER_BITS = 22
PIECE_BITS = 18
FRAGMENTS = 4
BROADCAST_IDS = 500_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct n-gram hashes)`` of every row; a text of fewer words is one n-gram."""
    for w in word_batches(column, SPACED_WORDS):
        h, bounds = w.hashes, w.bounds
        grams = combine([h[i:len(h) - width + 1 + i] for i in range(width)]) if len(h) >= width else h
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b - a >= width:
                g = np.sort(grams[a:b - width + 1])
                yield w.first_row + i, g[np.concatenate(([True], g[1:] != g[:-1]))]
            elif b > a:
                yield w.first_row + i, combine([np.array([b - a], np.uint64), *(h[j:j + 1] for j in range(a, b))])
            else:
                yield w.first_row + i, h[:0]


def _order_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common the n-grams of each counter are, on a fine logarithmic scale from 0 to 255.

    Every task counts its own documents in one array; the arrays are summed
    piece by piece, each piece by one task that holds one array at a time.
    """
    size, piece = 1 << ORDER_BITS, 1 << PIECE_BITS

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int32)
        for batch in batches:
            for _, g in shingle_sets(batch.column(0), width):
                np.add.at(total, (g >> np.uint64(64 - ORDER_BITS)).astype(np.int64), 1)
        for i in range(size // piece):
            yield pa.RecordBatch.from_pydict(
                {"piece": pa.array([i], pa.int32()),
                 "counts": pa.array([total[i * piece:(i + 1) * piece].tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                c = np.frombuffer(counts.as_buffer(), dtype=np.int32)
                total[i] = total[i] + c if i in total else c.astype(np.int64)
        for i, c in total.items():
            level = np.minimum(8 * np.log2(1 + c), 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()),
                                              "levels": pa.array([level.tobytes()], pa.binary())})

    summed = (docs.select("text").mapInArrow(count, "piece int, counts binary")
              .repartition(size // piece, "piece").mapInArrow(add, "piece int, levels binary"))
    levels = np.zeros(size, dtype=np.uint8)
    for row in summed.collect():
        levels[row.piece * piece:(row.piece + 1) * piece] = np.frombuffer(row.levels, np.uint8)
    return levels


def _sets_with_prefix(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n, signature, prefix)`` of every row; the prefix is in the global order."""
    levels = docs.sparkSession.sparkContext.broadcast(_order_levels(docs, width))

    @frees_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            signs = np.zeros(batch.num_rows, dtype=np.uint64)
            firsts, counts = [], np.zeros(batch.num_rows + 1, dtype=np.int32)
            for row, g in shingle_sets(batch.column(1), width):
                n = sizes[row] = len(g)
                if not n:
                    continue
                signs[row] = mix(g).sum(dtype=np.uint64)
                take = n - -(-n * percent // 100) + 1
                rank = levels.value[(g >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
                if take < n:
                    some = np.flatnonzero(rank <= np.partition(rank, take - 1)[take - 1])
                    g, rank = g[some], rank[some]
                firsts.append(g[np.argsort(rank, kind="stable")[:take]])
                counts[row + 1] = take
            prefix = pa.ListArray.from_arrays(
                pa.array(np.cumsum(counts, dtype=np.int32)),
                pa.array(np.concatenate(firsts or [signs[:0]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(signs.view(np.int64)), prefix],
                names=["doc_id", "n", "signature", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, signature long, prefix array<long>")


def _may_reach(percent: int, left: str, right: str) -> Column:
    """Whether sets can still reach the threshold when ``at`` is the place of their first common n-gram."""
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    room = F.least(n - F.col(f"{left}.at"), m - F.col(f"{right}.at"))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (
        room * (100 + percent) >= (n + m) * percent)


def _small(df: DataFrame) -> DataFrame:
    """``df``, a narrow table, broadcast in joins if it has at most ``BROADCAST_IDS`` rows, else joined by shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_IDS else df


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int,
            work: Workspace) -> DataFrame:
    """Those ``(src, dst)`` of ``pairs`` whose sets reach the threshold, counted by fragments."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    wanted = work.save(classes.join(ends, "node").select("node", "doc_id", "n", "signature"), "wanted")
    ids = _small(wanted.select("doc_id").distinct())

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, g in shingle_sets(batch.column(0), width):
                if len(g):
                    at = np.searchsorted(g >> np.uint64(32), np.arange(FRAGMENTS + 1)
                                         * ((1 << 32) // FRAGMENTS)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([len(g)] * FRAGMENTS, pa.int64()),
                         pa.array(np.repeat(mix(g).sum(dtype=np.uint64), FRAGMENTS).view(np.int64)),
                         pa.array(range(FRAGMENTS), pa.int32()),
                         pa.ListArray.from_arrays(pa.array(at), pa.array(g.view(np.int64)))],
                        names=["n", "signature", "fragment", "grams"])

    texts = docs.select("doc_id", "text").alias("d").join(
        ids.alias("i"), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), "left_semi").select("text")
    sets = texts.mapInArrow(cut, "n long, signature long, fragment int, grams array<long>")
    sets = work.save(sets.join(_small(wanted.select("node", "n", "signature")), ["n", "signature"])
                     .select("node", "n", "fragment", "grams"), "sets")
    a, b = (sets.select(F.col("node").alias(end), "fragment", F.col("n").alias(f"n_{end}"),
                        F.col("grams").alias(f"grams_{end}")) for end in ("src", "dst"))
    shared = F.size(F.array_intersect("grams_src", "grams_dst")).cast("long")
    # a set is there more than once where rows repeat an id and its text
    overlap = (_small(pairs).join(a, "src").join(b, ["dst", "fragment"])
               .groupBy("src", "dst", "n_src", "n_dst", "fragment").agg(F.max(shared).alias("part"))
               .groupBy("src", "dst", "n_src", "n_dst").agg(F.sum("part").alias("overlap")))
    union = F.col("n_src") + F.col("n_dst") - F.col("overlap")
    return work.save(overlap.filter(F.col("overlap") * 100 >= union * percent).select("src", "dst"), "linked")


def _own() -> Column:
    """What orders the rows of a group: the id, nulls last, then the set."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "n", "signature")


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n, signature, component_id, first)`` of every row: size and signature of its set, and its group.

    ``first`` describes the row that comes first in the group.
    """
    work = Workspace(docs.sparkSession, "ngram_join")
    rows = work.save(_sets_with_prefix(docs, width, percent), "rows")
    classes = work.save(
        rows.filter("n > 0").groupBy("n", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")

    keys = classes.select("node", "n", F.posexplode("prefix").alias("at", "gram"))
    # the class where a common n-gram comes first has the fewest n-grams of its own: the centre of its group
    shared = (keys.groupBy("gram").agg(F.min(F.struct("at", "node", "n")).alias("first"), F.count("*").alias("size"))
              .filter("size > 1"))
    star = (F.col("m.node") != F.col("first.node")) & _may_reach(percent, "first", "m")
    members = work.save(keys.join(shared, "gram").alias("m").select("m.*", star.alias("star"))
                        .filter("size > 2 or star"), "members")
    tried = work.save(members.filter("star").select(
        F.least("node", "first.node").alias("src"), F.greatest("node", "first.node").alias("dst"))
        .distinct(), "star")
    links = _linked(tried, classes, docs, width, percent, work)

    label = component_labels(links).withColumnRenamed("id", "node")
    placed = work.save(members.filter("size > 2").join(_small(label), "node", "left").select(
        "gram", "node", "n", "at", F.coalesce("component", "node").alias("component")), "placed")
    by_part = placed.groupBy("gram", "component").agg(F.count("*").alias("size"))
    main = (by_part.groupBy("gram").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                        F.count("*").alias("parts")).filter("parts > 1"))
    apart = work.save(placed.join(main, "gram"), "apart")
    left, right = apart.filter("component <> main").alias("l"), apart.alias("r")
    rest = (left.join(right, (F.col("l.gram") == F.col("r.gram")) & (F.col("l.component") != F.col("r.component"))
                      & _may_reach(percent, "l", "r"))
            .select(F.least("l.node", "r.node").alias("src"), F.greatest("l.node", "r.node").alias("dst"))
            .distinct())
    rest = work.save(rest.join(tried, ["src", "dst"], "left_anti"), "rest")
    links = links.unionByName(_linked(rest, classes, docs, width, percent, work))

    label = component_labels(links).withColumnRenamed("id", "node")
    known = classes.select("node", "n", "signature", "doc_id").join(label, "node", "left")
    group = F.coalesce("component", "node")
    least = known.groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id"), F.min(_own()).alias("first"))
    named = known.select("n", "signature", group.alias("group")).join(least, "group")
    return work.finish(
        rows.select("doc_id", "n", "signature").join(named, ["n", "signature"], "left")
        .select("doc_id", "n", "signature", "component_id", "first"))


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, after lower-casing A to Z.
    Two rows link when their sets of ``width``-word n-grams have a Jaccard index of at
    least ``percent`` hundredths; ``component_id`` is the least ``doc_id`` that links reach.
    A row with fewer words is one n-gram. A null text or one without words has
    ``n_shingles`` 0 and links with nothing. Rows that repeat a ``doc_id`` count as rows of
    their own, each with its own text; null ids stay and never name a component unless no
    other id is in it. Other columns are ignored.
    """
    return _groups(docs, width, percent).select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents: three-word n-grams, Jaccard index of 0.9 or more."""
    return similar_documents(documents(spark, tables_dir))


def _set_keys(width: int) -> Callable[[Column], Column]:
    """Size and signature of a text's set, as ``_groups`` gives them."""

    def describe(texts: pa.Array) -> pa.Array:
        n, signature = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
        for row, g in shingle_sets(texts, width):
            n[row], signature[row] = len(g), mix(g).sum(dtype=np.uint64)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(signature.view(np.int64))], ["n", "signature"])

    return F.arrow_udf(describe, "n long, signature long")


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the row with the least ``doc_id``, null ids last.

    Near copies share ``percent`` hundredths of their ``width``-word n-grams, or are linked by such. Rows are
    judged by their own text, also where they share an id or have none. Rows without words are no copies of each
    other and all stay. Of rows that repeat both an id and a set of n-grams, one stays.
    """
    groups = _groups(docs, width, percent)
    gone = groups.filter((F.col("n") > 0) & (_own() != F.col("first"))).select("doc_id", "n", "signature").distinct()
    gone = Workspace(docs.sparkSession, "ngram_join").save(gone, "gone")
    # an id of one row names that row
    shared = groups.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_shared"))
    if shared.isEmpty():
        return docs.join(_small(gone.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    of_shared = F.col("doc_id").eqNullSafe(F.col("_shared"))
    single = docs.join(shared, of_shared, "left_anti")
    single = single.join(_small(gone.select("doc_id").filter("doc_id IS NOT NULL")), "doc_id", "left_anti").select(*docs.columns)
    rows = docs.join(shared, of_shared, "left_semi").select(
        F.struct(*docs.columns).alias("row"), _set_keys(width)(F.col("text").cast("string")).alias("set"))
    left = rows.alias("r").join(gone.alias("g"), F.col("r.row.doc_id").eqNullSafe(F.col("g.doc_id")) & (
        F.col("r.set.n") == F.col("g.n")) & (F.col("r.set.signature") == F.col("g.signature")), "left_anti")
    one = left.filter("set.n > 0").groupBy("row.doc_id", "set").agg(F.min("row").alias("row")).select("row.*")
    return single.unionByName(one).unionByName(left.filter("set.n = 0").select("row.*"))
