"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from features of its
writing (kinds of characters, punctuation, repetition) and its words, a gated attention layer
weighs the passages, and the weighted mean of their encodings is scored. Only
documents have labels: the attention learns by itself which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.tables import documents, read_table, spread_passages
from regionstats.llm.words import SPACED_WORDS, word_batches

PASSAGE_WORDS = 64
#: At most so many labelled documents are learned from, and so many passages of so many characters of each.
TRAINING_ROWS = 3000
TRAINING_PASSAGES, PASSAGE_CHARS = 30, 1_000
HIDDEN, ATTENTION, EPOCHS = 16, 8, 60
CUT = 0.3
#: Kinds of bytes whose shares describe a passage.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "'\"-()", "|/\\<>{}[]_",
         "#$%&*+=@^~`")
_KIND_OF = np.full(256, len(KINDS), dtype=np.int64)
for _k, _chars in enumerate(KINDS):
    _KIND_OF[list(_chars.encode())] = _k
#: Words are counted by hash in so many places.
WORD_BITS = 6
FEATURES = len(KINDS) + 9 + (1 << WORD_BITS)


class Passages(NamedTuple):
    """Features of passages, and the place of each document's first passage (and the end)."""

    features: np.ndarray
    bounds: np.ndarray


def passages(column: pa.Array) -> Iterator[Passages]:
    """Passages of all rows, slice by slice; a row without words has one passage of zeros."""
    for w in word_batches(column, SPACED_WORDS, lower=False):
        words = np.diff(w.bounds)
        parts = np.maximum(-(-words // PASSAGE_WORDS), 1)
        bounds = np.concatenate(([0], np.cumsum(parts)))
        nth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], parts)
        first = np.repeat(w.bounds[:-1], parts) + nth * PASSAGE_WORDS
        last = np.minimum(first + PASSAGE_WORDS, np.repeat(w.bounds[1:], parts))
        size = last - first
        full = size > 0
        out = np.zeros((len(size), FEATURES))
        if full.any():
            first, size = first[full], size[full]
            owner = np.repeat(np.arange(len(size)), size)
            n = size.astype(float)
            length = w.ends - w.starts
            from_byte, to_byte = w.starts[first], w.ends[last[full] - 1]
            kind = _KIND_OF[w.data]
            chars = (to_byte - from_byte).astype(float)
            x = np.zeros((len(size), FEATURES))
            for k in range(len(KINDS) + 1):
                count = np.concatenate(([0], np.cumsum(kind == k)))
                x[:, k] = (count[to_byte] - count[from_byte]) / chars
            at = len(KINDS) + 1
            mean = np.add.reduceat(length, first) / n
            x[:, at] = np.minimum(mean, 40) / 10
            x[:, at + 1] = np.sqrt(np.maximum(np.add.reduceat(length.astype(float) ** 2, first) / n - mean ** 2, 0)) / 10
            again = np.concatenate(([False], w.hashes[1:] == w.hashes[:-1]))
            x[:, at + 2] = np.add.reduceat(again.astype(float), first) / n
            order = np.lexsort((w.hashes, owner))
            h, o = w.hashes[order], owner[order]
            fresh = np.concatenate(([True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])))
            x[:, at + 3] = np.bincount(o, fresh, len(size)) / n
            tail = kind[w.ends - 1]
            x[:, at + 4] = np.add.reduceat((tail > 3).astype(float), first) / n
            x[:, at + 5] = np.add.reduceat(((length == 1) & (tail > 2)).astype(float), first) / n
            x[:, at + 6] = np.minimum(n, PASSAGE_WORDS) / PASSAGE_WORDS
            x[:, at + 7] = 1
            word = owner << WORD_BITS | (w.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
            x[:, at + 8:] = np.bincount(word, minlength=len(size) << WORD_BITS).reshape(len(size), -1) / n[:, None]
            out[full] = x
        yield Passages(out, bounds)


class QualityModel(NamedTuple):
    """Weights of the encoder (``w``), the gated attention (``v``, ``u``, ``a``) and the score (``c``)."""

    mean: np.ndarray
    scale: np.ndarray
    w: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _forward(m: QualityModel, p: Passages) -> dict[str, np.ndarray]:
    owner = np.repeat(np.arange(len(p.bounds) - 1), np.diff(p.bounds))
    x = np.column_stack(((p.features - m.mean) / m.scale, np.ones(len(p.features))))
    h = np.tanh(x @ m.w)
    t, g = np.tanh(h @ m.v), _sigmoid(h @ m.u)
    e = (t * g) @ m.a
    e = np.exp(e - np.maximum.reduceat(e, p.bounds[:-1])[owner])
    weight = e / np.add.reduceat(e, p.bounds[:-1])[owner]
    z = np.add.reduceat(weight[:, None] * h, p.bounds[:-1])
    return {"owner": owner, "x": x, "h": h, "t": t, "g": g, "weight": weight, "z": z,
            "score": _sigmoid(z @ m.c[:-1] + m.c[-1])}


def _gradients(m: QualityModel, f: dict[str, np.ndarray], target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    d = (f["score"] - target) / len(target)
    dz = d[:, None] * m.c[:-1]
    dh = f["weight"][:, None] * dz[f["owner"]]
    pull = (dz[f["owner"]] * f["h"]).sum(axis=1)
    mean = np.bincount(f["owner"], f["weight"] * pull, len(target))
    de = f["weight"] * (pull - mean[f["owner"]])
    dt = de[:, None] * m.a * f["g"] * (1 - f["t"] ** 2)
    dg = de[:, None] * m.a * f["t"] * f["g"] * (1 - f["g"])
    dh += dt @ m.v.T + dg @ m.u.T
    return {"w": f["x"].T @ (dh * (1 - f["h"] ** 2)), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
            "a": (f["t"] * f["g"]).T @ de, "c": np.append(f["z"].T @ d, d.sum())}


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> QualityModel:
    """Fit the network to labelled texts with Adam, in batches of 256 documents."""
    found = [Passages(p.features[a:b], np.array([0, b - a])) for p in passages(pa.array(texts, pa.string()))
             for a, b in zip(p.bounds[:-1], p.bounds[1:], strict=True)]
    rng = np.random.default_rng(7)
    every = np.concatenate([p.features for p in found]) if found else np.zeros((1, FEATURES))
    size = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    m = QualityModel(every.mean(axis=0), every.std(axis=0) + 1e-3, size(FEATURES + 1, HIDDEN), size(HIDDEN, ATTENTION),
                     size(HIDDEN, ATTENTION), size(ATTENTION), np.zeros(HIDDEN + 1))
    target, step = np.array(labels, dtype=float), 0
    slow, square = ({k: 0.0 for k in "wvuac"} for _ in range(2))
    for _ in range(epochs):
        order = rng.permutation(len(found))
        for lo in range(0, len(order), 256):
            rows, step = order[lo:lo + 256], step + 1
            bounds = np.concatenate(([0], np.cumsum([len(found[i].features) for i in rows])))
            f = _forward(m, Passages(np.concatenate([found[i].features for i in rows]), bounds))
            new = {}
            for k, g in _gradients(m, f, target[rows]).items():
                slow[k] = 0.9 * slow[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                new[k] = getattr(m, k) - 0.01 * (slow[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
            m = m._replace(**new)
    return m


def scores(m: QualityModel, column: pa.Array) -> np.ndarray:
    """The chance of a good label for every text."""
    return np.concatenate([_forward(m, p)["score"] for p in passages(column)] or [np.zeros(0)])


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, a fifth of all."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to a bounded sample of the labelled documents that are not held out.

    The sample takes up to ``rows`` documents, in an order that depends on their ids alone; of a long text,
    passages from all its parts are taken. The order is drawn over the labels, so texts are read for the
    sample only.
    """
    usable = (labels.filter(F.col("quality").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    chosen = usable.orderBy(F.xxhash64(F.lit("quality"), "doc_id"), "doc_id").limit(rows)
    texts = spread_passages("text", TRAINING_PASSAGES, PASSAGE_CHARS)
    sample = (docs.filter(F.col("text").isNotNull()).select("doc_id", texts.alias("text"))
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect())
    return fit([r.text for r in sample], [int(r.quality > 0) for r in sample])


def predict_quality(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    ``score`` is the chance that the whole text is of good quality and depends on the text alone;
    ``predicted`` is 1 from ``cut`` on. A null text scores like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(shared.value, batch.column(1)))],
                                             names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= cut).cast("int").alias("predicted"))


def predict_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    return predict_quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
