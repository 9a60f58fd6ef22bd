"""Scoring documents for quality with an additive model that can be read as tables.

A text is described by a dozen measures of its form.  The model holds one
lookup table per measure and one for each of a few pairs of measures; a score
is the sum of the entries that a text falls into.  The tables are learnt by
boosting: in turn, again and again, each measure gets a tree of two or three
cuts on what all others leave unexplained, and the tree is added to its table.

The model is fitted on a bounded sample of labelled documents; every document
is then measured and scored on its whole text.

Defined cases: null and empty texts have the measures of a text without words;
without labels of both classes every score is the known class (1 without
labels); repeated rows score alike; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.llm.hashing import SPACED_WORDS, delimited, hashed_words, text_slices
from lanerates.llm.samples import fold, labelled_sample
from lanerates.sources.tables import read_table

MEASURES = ["log_bytes", "word_bytes", "symbols", "marks", "stops", "digits", "capitals", "non_ascii", "lines",
            "distinct_words", "repeated_words", "repeated_pairs"]
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
BINS = 32
ROUNDS = 120
PAIRS = 6
PAIR_ROUNDS = 40
RATE = 0.2
#: Added to a leaf's curvature, so that leaves of few rows stay near 0.
DAMPING = 5.0
#: One label in so many is held out of training.
FOLDS = 3


def _classes() -> np.ndarray:
    """For each byte value, which of the counted classes it belongs to."""
    out = np.zeros((7, 256), dtype=np.int32)
    for k, members in enumerate((b"#*$%&|<>@^~_=+{}[]\\/", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), bytes(range(128, 256)), b"\n")):
        out[k, list(members)] = 1
    return out


_CLASSES = _classes()


def measures(texts: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` for each :func:`~lanerates.llm.hashing.delimited` text."""
    out = np.zeros((len(texts), len(MEASURES)))
    for (first, content, bounds), words in zip(text_slices(texts), hashed_words(texts, SPACED_WORDS), strict=True):
        size, n = np.diff(bounds).astype(float), np.diff(words.bounds)
        rows = slice(first, first + len(size))
        shares = [np.add.reduceat(table[content], bounds[:-1]) / size for table in _CLASSES]
        hashes, row = words.hashes, np.repeat(np.arange(len(n)), n)
        pairs, pair_bounds = words.shingles(2)
        same = np.zeros(len(hashes))
        same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])

        def distinct(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.array([len(np.unique(values[a:b])) for a, b in zip(ends[:-1], ends[1:])]) / np.maximum(np.diff(ends), 1)

        out[rows] = np.column_stack([
            np.log(size), size / (n + 1), *shares, distinct(hashes, words.bounds), np.bincount(row, same, len(n)) / np.maximum(n, 1),
            1 - distinct(pairs, pair_bounds)])
    return out


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    left, weight = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    right, other = slope.sum() - left, curve.sum() - weight
    gain = left**2 / (weight + DAMPING) + right**2 / (other + DAMPING) - slope.sum()**2 / (curve.sum() + DAMPING)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """A leaf value for each bin, from a tree of at most three cuts."""
    leaves = [(0, len(slope))]
    for _ in range(3):
        gain, cut, leaf = max(((*_best_cut(slope[a:b], curve[a:b]), k) for k, (a, b) in enumerate(leaves)), key=lambda x: x[0])
        if gain <= 1e-9:
            break
        a, b = leaves[leaf]
        leaves[leaf:leaf + 1] = [(a, a + cut), (a + cut, b)]
    out = np.empty(len(slope))
    for a, b in leaves:
        out[a:b] = slope[a:b].sum() / (curve[a:b].sum() + DAMPING)
    return out


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts the first measure, then either side by the second."""
    best = (-1.0, np.zeros_like(slope))
    for cut in range(4, len(slope), 4):
        gain, out = 0.0, np.empty_like(slope)
        for side in (slice(0, cut), slice(cut, None)):
            g, h = slope[side].sum(0), curve[side].sum(0)
            _, at = _best_cut(g, h)
            for part in (slice(0, at), slice(at, None)):
                out[side, part] = g[part].sum() / (h[part].sum() + DAMPING)
                gain += g[part].sum()**2 / (h[part].sum() + DAMPING)
        best = max(best, (gain, out), key=lambda x: x[0])
    return best


@dataclass
class AdditiveModel:
    """Bin edges and a lookup table for each measure, tables for pairs of them, and a base score."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, values.T)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        if self.edges:
            bins = self.bins(values)
            for k, table in enumerate(self.tables):
                total += table[bins[:, k]]
            for (a, b), table in self.pairs.items():
                total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn lookup tables from measured texts with labels 0 and 1."""
    good = labels.sum()
    if good in (0, len(labels)):
        return AdditiveModel(-35.0 if len(labels) and not good else 35.0)
    model = AdditiveModel(float(np.log(good / (len(labels) - good))))
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(values)
    total = np.full(len(labels), model.base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            slope, curve = gradients()
            step = RATE * _tree(np.bincount(bins[:, k], slope, BINS), np.bincount(bins[:, k], curve, BINS))
            table += step
            total += step[bins[:, k]]

    def joint(a: int, b: int) -> tuple[float, np.ndarray]:
        slope, curve = gradients()
        cell = bins[:, a] * BINS + bins[:, b]
        return _pair_tree(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (slope, curve)))

    ranked = sorted(combinations(range(len(model.tables)), 2), key=lambda pair: -joint(*pair)[0])
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            step = RATE * joint(a, b)[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def measured(documents: DataFrame, model: AdditiveModel | None = None) -> DataFrame:
    """doc_id with the ``measures`` of its text, or with its ``score`` by a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measures(batch["text"])
            found = pa.array(list(values), pa.list_(pa.float64())) if model is None else pa.array(model.scores(values))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "found"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    name, out = ("measures", "array<double>") if model is None else ("score", "double")
    return (documents.select("doc_id", delimited("text").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, found {out}").withColumnRenamed("found", name))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on ``labels.quality`` without the held-out fold 1."""
    sample = labelled_sample(documents, labels, "quality", fold("doc_id", FOLDS) != 1, rows)
    known = sample.select(F.struct("doc_id", "label").alias("doc_id"), "text")
    table = measured(known).select("doc_id.*", "measures").toArrow().sort_by("doc_id")
    values = np.array(table["measures"].to_pylist(), dtype=float).reshape(-1, len(MEASURES))
    return fit(values, table["label"].to_numpy())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the documents table, learnt from the labels table."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    return measured(documents, model).select(
        "doc_id", (fold("doc_id", FOLDS) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
