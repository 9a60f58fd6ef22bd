"""Scoring documents for toxicity with a linear model on character n-grams.

The features of a text are which runs of 4, 6 and 8 bytes occur in it, letters
in lower case and white space as one kind of space, so an insult counts
wherever it stands and however long the text is.  Each feature is scaled by its
naive Bayes log-count ratio between toxic and clean training texts, and a
logistic regression learns one weight for each: the ratio brings in what one
class says more often, the regression what really tells them apart.  Only signs
of toxicity are features, since a text is not clean for what else it says.

The model is fitted on a bounded sample of labelled texts.  Spark counts their
n-grams and picks the features; the driver sees only those and which of them
each sampled text holds, never a text.  Every document is then scored on its
whole text.

Defined cases: null and empty texts score as texts without any feature; without
labels of both classes every score is the known class (0 without labels);
repeated rows score alike; very long texts are read whole, and each feature
counts once; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.llm.hashing import delimited, text_slices
from lanerates.llm.samples import fold, labelled_sample
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

GRAM_SIZES = (4, 6, 8)
BUCKET_BITS = 20
#: Text taken at a time; each byte needs about 100 bytes of memory meanwhile.
SLICE_BYTES = 1 << 18
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 12_000
#: Features kept: the signs of toxicity least likely to be chance, by likelihood ratio.
FEATURES = 3000
MIN_DOCUMENTS = 4
SMOOTHING = 1.0
PENALTY = 1e-4
#: Fitting ends when this many steps lower the loss by less than ``SETTLED`` of it.
PATIENCE = 50
SETTLED = 0.01
#: Tasks that count the sample's n-grams; each sends on one row a bucket at most.
COUNTING_TASKS = 8
#: One label in so many is held out of training.
FOLDS = 5

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED[[9, 10, 11, 12, 13]] = 32


def gram_buckets(content: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams that lie inside one text, by start position, and whether they do."""
    codes = _FOLDED[content]
    n = max(0, len(codes) - size + 1)
    packed = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        packed |= codes[k:k + n] << np.uint64(8 * k)
    packed = (packed + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
    inside = np.ones(n, dtype=bool)
    for k in range(1, size):
        ends = bounds[1:] - k
        inside[ends[(ends >= 0) & (ends < n)]] = False
    return (packed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), inside


def present(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, bucket) of the distinct features of each text, only the ``wanted`` ones if given."""
    for first, content, bounds in text_slices(texts, SLICE_BYTES):
        pairs = []
        for size in GRAM_SIZES:
            buckets, inside = gram_buckets(content, bounds, size)
            at = np.flatnonzero(inside if wanted is None else inside & wanted[buckets])
            rows = np.searchsorted(bounds, at, "right") - 1
            pairs.append(rows << BUCKET_BITS | buckets[at])
        found = np.sort(np.concatenate(pairs))
        found = found[np.diff(found, prepend=-1) != 0]
        yield first, len(bounds) - 1, found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """``weights`` per bucket (0: not a feature) and a ``bias``."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out, wanted = np.full(len(texts), self.bias), self.weights != 0
        for first, rows, row, bucket in present(texts, wanted):
            out[first:first + rows] += np.bincount(row, self.weights[bucket], rows)
        return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, clean, toxic): in how many of a task's texts of each class a bucket's n-grams occur."""
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size), dtype=np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for first, _, row, bucket in present(batch["text"]):
            np.add.at(counts, (labels[first + row], bucket), 1)
    buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in (buckets, *counts[:, buckets])], ["bucket", "clean", "toxic"])


def signs(sample: DataFrame, clean: int, toxic: int) -> DataFrame:
    """The ``FEATURES`` buckets that speak most surely for toxicity, with their log-count ``ratio``.

    ``clean`` and ``toxic`` are the numbers of sampled texts of each class.
    """
    counts = (sample.repartition(COUNTING_TASKS, "doc_id").select("text", "label").mapInArrow(_count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = {kind: (F.col(kind) + SMOOTHING) / (total + 2 * SMOOTHING) for kind, total in (("clean", clean), ("toxic", toxic))}

    def surprise(seen: Column, total: int, part: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (total * part))).otherwise(0.0)

    among = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    strength = sum((surprise(F.col(kind), total, among) + surprise(total - F.col(kind), total, 1 - among)
                    for kind, total in (("clean", clean), ("toxic", toxic))), F.lit(0.0))
    return (counts.where(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS).where(share["toxic"] > share["clean"])
            .select("bucket", F.log(share["toxic"] / share["clean"]).alias("ratio"), strength.alias("strength"))
            .orderBy(F.desc("strength"), "bucket").limit(FEATURES).select("bucket", "ratio"))


def regress(row: np.ndarray, column: np.ndarray, value: np.ndarray, features: int, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on the sparse matrix ``value`` at (``row``, ``column``).

    Both classes weigh the same in all, however rare toxic texts are.
    """
    share = 0.5 / np.bincount(labels, minlength=2)[labels]
    # Adam on the whole sample: few steps, no randomness.
    weights = np.zeros(features + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    losses: list[float] = []
    while len(losses) <= PATIENCE or losses[-1] < (1 - SETTLED) * losses[-1 - PATIENCE]:
        logit = weights[-1] + np.bincount(row, value * weights[column], len(labels))
        losses.append(float(share @ (np.logaddexp(0, logit) - labels * logit)) + PENALTY / 2 * float(weights[:-1] @ weights[:-1]))
        error = (1 / (1 + np.exp(-np.clip(logit, -35, 35))) - labels) * share
        slope = np.append(np.bincount(column, value * error[row], features) + PENALTY * weights[:-1], error.sum())
        mean, square, step = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2, len(losses)
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on ``labels.toxic`` without the held-out fold 0."""
    size = 1 << BUCKET_BITS
    sample = cut_lineage(labelled_sample(documents, labels, "toxic", fold("doc_id", FOLDS) != 0, rows)
                         .select("doc_id", delimited("text").alias("text"), "label"))
    clean, toxic = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not clean or not toxic:
        return ToxicityModel(np.zeros(size), 35.0 if toxic else -35.0)
    chosen = signs(sample, clean, toxic).toArrow()
    buckets, ratio = chosen["bucket"].to_numpy(), chosen["ratio"].to_numpy()
    place = np.full(size, -1)
    place[buckets] = np.arange(len(buckets))

    def holds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, row, bucket in present(batch["text"], place >= 0):
                starts = np.searchsorted(row, np.arange(count + 1)).astype(np.int32)
                held = pa.ListArray.from_arrays(starts, place[bucket].astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:first + count], batch["label"][first:first + count], held],
                                                 ["doc_id", "label", "held"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    table = sample.mapInArrow(holds, f"doc_id {kind}, label int, held array<int>").toArrow().sort_by("doc_id")
    held = table["held"].combine_chunks()
    column = held.flatten().to_numpy()
    row = np.repeat(np.arange(len(table)), held.value_lengths().to_numpy())
    weights, bias = regress(row, column, ratio[column], len(ratio), table["label"].to_numpy())
    out = np.zeros(size)
    out[buckets] = weights * ratio
    return ToxicityModel(out, bias)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity ``score`` (0 to 1) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(batch["text"]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", delimited("text").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the documents table, learnt from the labels table."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    return score(documents, model).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
