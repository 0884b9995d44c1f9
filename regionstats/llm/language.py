"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary. A language gives each piece a
probability; a word's probability is the sum over every way to cut it into
pieces, which a forward pass over the word's letters computes without listing
them. Probabilities are fitted by expectation maximisation on labelled texts.

The score of a text is the product over all its words. Words repeat, so each
task keeps the values of the words that it has met.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.memory import frees_memory
from regionstats.llm.tables import documents, spread_passages
from regionstats.llm.words import WIDE_LETTERS, HashSlots, combine, mix, spelled, word_batches

UNKNOWN = "und"
#: At most so many labelled texts of a language are learned from, and so many passages of so many characters of each.
TRAINING_ROWS = 200
PASSAGES, PASSAGE_CHARS = 20, 1_000
ROUNDS = 3
LONGEST_PIECE = 8
CACHED_WORDS = 1_000_000
WORD_START = "▁"
#: Letters without a piece of their own share one with the others of their block of 128 characters.
BLOCK_BITS = 7
BLOCKS = 0x110000 >> BLOCK_BITS
LETTERS = regex.compile(r"[\p{L}\p{M}]+")
LONGEST_WORD = 40


class Pieces(NamedTuple):
    """Sorted hashes of the vocabulary's pieces; ``maybe`` rules out most other hashes at once."""

    hashes: np.ndarray
    maybe: np.ndarray


class LanguageModel(NamedTuple):
    """``scores[i]`` has the probability of piece ``i`` in every language; the last ``BLOCKS`` rows are those of other letters."""

    languages: list[str]
    pieces: Pieces
    scores: np.ndarray


class Lattice(NamedTuple):
    """All pieces that fit somewhere in some words, ordered by the letter where they end."""

    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    size: np.ndarray


def _runs(words: list[str]) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Sizes and first places of the words, one after another, and hashes of all runs of 1, 2, ... letters."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))

    def hashes() -> Iterator[np.ndarray]:
        run = letters
        for k in range(1, LONGEST_PIECE + 1):
            yield run
            run = combine([run[:-1], letters[k:]]) if len(run) > 1 else run[:0]

    return sizes, np.cumsum(sizes) - sizes, hashes()


def piece_table(pieces: list[str]) -> Pieces:
    sizes, first, runs = _runs(pieces)
    hashes = np.sort(np.concatenate([run[first[sizes == k]] for k, run in enumerate(runs, 1)]))
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[mix(hashes) >> np.uint64(42)] = True
    return Pieces(hashes, maybe)


def read_pieces(vocabulary_file: str) -> Pieces:
    """The short letter pieces of a sentencepiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return piece_table(sorted(p for p in found if len(p) <= LONGEST_PIECE and p.removeprefix(WORD_START).isalpha()))


def lattice(words: list[str], pieces: Pieces) -> Lattice:
    """The lattice of ``words``; a letter that is no piece of its own counts as that of its block."""
    sizes, first, runs = _runs([WORD_START + w for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(owner)) - first[owner]
    found = []
    for k, run in enumerate(runs, 1):
        at = np.arange(len(run)) if k == 1 else np.flatnonzero(pieces.maybe[mix(run) >> np.uint64(42)])
        at = at[place[at] + k <= sizes[owner[at]]]
        piece = np.searchsorted(pieces.hashes, run[at])
        known = pieces.hashes[np.minimum(piece, len(pieces.hashes) - 1)] == run[at]
        if k == 1:
            # runs of one letter are the letters themselves
            piece = np.where(known, piece, len(pieces.hashes) + (run[at] >> np.uint64(BLOCK_BITS)).astype(np.int64))
        else:
            at, piece = at[known], piece[known]
        found.append((owner[at], place[at], place[at] + k, piece))
    word, begin, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((word, end))
    return Lattice(word[order], begin[order], end[order], piece[order], sizes)


def _forward(x: Lattice, scores: np.ndarray) -> np.ndarray:
    """``[word, letter, language]``: summed probability of all segmentations up to each letter."""
    alpha = np.zeros((len(x.size), int(x.size.max(initial=0)) + 1, scores.shape[1]))
    alpha[:, 0] = 1
    stops = np.searchsorted(x.end, np.arange(alpha.shape[1] + 1))
    for at in range(1, alpha.shape[1]):
        s = slice(stops[at], stops[at + 1])
        w = x.word[s]
        first = np.flatnonzero(np.diff(w, prepend=-1))
        if len(first):
            alpha[w[first], at] = np.add.reduceat(alpha[w, x.begin[s]] * scores[x.piece[s]], first)
    return alpha


def _expected_counts(x: Lattice, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``counts[word, language]`` occurrences of the words."""
    alpha = _forward(x, scores)
    beta = np.zeros_like(alpha)
    rows = np.arange(len(x.size))
    total = alpha[rows, x.size]
    beta[rows, x.size] = counts / np.maximum(total, 1e-300)
    out = np.zeros_like(scores)
    stops = np.searchsorted(x.end, np.arange(alpha.shape[1] + 1))
    for at in range(alpha.shape[1] - 1, 0, -1):
        s = slice(stops[at], stops[at + 1])
        later = beta[x.word[s], at] * scores[x.piece[s]]
        np.add.at(beta, (x.word[s], x.begin[s]), later)
        np.add.at(out, x.piece[s], alpha[x.word[s], x.begin[s]] * later)
    return out


def _letter_runs(word: str) -> list[str]:
    """The runs of letters and their marks in ``word``, in lower case; long ones are cut, which bounds the lattice."""
    return [run[i:i + LONGEST_WORD] for run in LETTERS.findall(word.lower()) for i in range(0, len(run), LONGEST_WORD)]


def fit(texts: list[tuple[str, str]], pieces: Pieces, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities to ``(language, text)`` rows."""
    languages = sorted({lang for lang, _ in texts})
    seen: dict[str, Counter[int]] = {}
    for lang, text in texts:
        k = languages.index(lang)
        for w in word_batches(pa.array([text], pa.string()), WIDE_LETTERS):
            for word in spelled(w, np.arange(len(w.hashes))):
                for run in _letter_runs(word):
                    seen.setdefault(run, Counter())[k] += 1
    words = sorted(seen)
    counts = np.zeros((len(words), len(languages)))
    for i, word in enumerate(words):
        for k, n in seen[word].items():
            counts[i, k] = n
    rows = len(pieces.hashes) + BLOCKS
    scores = np.full((rows, len(languages)), 1 / rows)
    parts = [(lattice(words[i:i + 20_000], pieces), counts[i:i + 20_000]) for i in range(0, len(words), 20_000)]
    for _ in range(rounds if words else 0):
        expected = sum(_expected_counts(x, scores, c) for x, c in parts) + 0.01
        scores = expected / expected.sum(axis=0)
    return LanguageModel(languages, pieces, scores)


class LanguageScorer:
    """Scores texts with a model and remembers the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.slots = HashSlots()
        self.values = np.zeros((0, len(self.model.languages) + 1), dtype=np.float32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        """Log-probabilities of each word, and a last column that tells whether it has a letter."""
        values = np.zeros((len(words), self.values.shape[1]))
        values[:, -1] = [any(map(str.isalpha, w)) for w in words]
        cut = [(i, run) for i, w in enumerate(words) for run in _letter_runs(w)]
        for lo in range(0, len(cut), 20_000):
            part = cut[lo:lo + 20_000]
            x = lattice([w for _, w in part], self.model.pieces)
            total = _forward(x, self.model.scores)[np.arange(len(part)), x.size]
            np.add.at(values[:, :-1], [i for i, _ in part], np.log(np.maximum(total, 1e-300)))
        self.values = np.concatenate((self.values, values.astype(np.float32)))
        return self.slots.add(keys)

    def score(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability against the others."""
        names, best = [], []
        for w in word_batches(column, WIDE_LETTERS):
            keys, first, at = np.unique(w.hashes, return_index=True, return_inverse=True)
            if self.slots.count > CACHED_WORDS:
                self._clear()
            slots = self.slots.find(keys)
            new = np.flatnonzero(slots < 0)
            if len(new):
                slots[new] = self._learn(keys[new], spelled(w, first[new]))
            sums = np.zeros((len(w.bounds) - 1, self.values.shape[1]))
            full = np.flatnonzero(np.diff(w.bounds))
            if len(full):
                sums[full] = np.add.reduceat(self.values[slots[at]].astype(np.float64), w.bounds[full])
            logs = sums[:, :-1]
            if logs.shape[1]:
                chance = 1 / np.exp(np.minimum(logs - logs.max(axis=1, keepdims=True), 0)).sum(axis=1)
                which = logs.argmax(axis=1)
            known = (sums[:, -1] > 0) & (logs.shape[1] > 0)
            names += [self.model.languages[which[i]] if k else UNKNOWN for i, k in enumerate(known)]
            best.append(np.where(known, chance, 0.0) if logs.shape[1] else np.zeros(len(sums)))
        return names, np.concatenate(best) if best else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, a third of all."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def train(docs: DataFrame, vocabulary_file: str, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model to a bounded sample of the documents that have ``lang`` and are not held out.

    The sample takes up to ``rows`` documents of each language, in an order that depends on their
    ids alone; of a long text, passages from all its parts are taken.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()
                         & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
    order = F.xxhash64(F.lit("language"), "doc_id")
    share = usable.groupBy("lang").agg(F.count("*").alias("n"))
    # twice the wanted share by hash first, so that only few texts are sorted
    picked = (usable.join(F.broadcast(share), "lang")
              .filter(F.pmod(order, F.lit(1_000_003)) * F.col("n") <= 2 * rows * 1_000_003)
              .select("lang", spread_passages("text", PASSAGES, PASSAGE_CHARS).alias("text"), order.alias("order")))
    sample = [(r.lang, r.text) for r in picked.groupBy("lang").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("order", "text"))), 1, rows).alias("rows"))
        .select("lang", F.explode("rows.text").alias("text")).collect()]
    return fit(sample, read_pieces(vocabulary_file))


def _vocabulary(path: str | None) -> str:
    return path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def _language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Language of ``text`` and its score. Only texts go to Python; words are remembered for one task."""
    shared = spark.sparkContext.broadcast(model)

    @frees_memory
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LanguageScorer(shared.value)
        for texts in parts:
            names, scores = scorer.score(texts)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text.cast("string"))


def predict_languages(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    The model learns from ``text`` and ``lang`` of documents that are not held out; a prediction
    sees the text alone. ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter.
    """
    model = train(docs, _vocabulary(vocabulary_file))
    rows = docs.select(F.col("doc_id").cast("long"), _language(F.col("text"), model, docs.sparkSession).alias("found"))
    return rows.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       F.col("found.lang").alias("lang_pred"), "found.score")


def in_a_known_language(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns.

    Null texts and those without a letter have none. Where no row tells its language, every
    text with a letter stays.
    """
    model = train(docs, _vocabulary(vocabulary_file))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(_language(F.col("text"), model, docs.sparkSession).getField("lang") != UNKNOWN)


def predict_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return predict_languages(documents(spark, tables_dir))
