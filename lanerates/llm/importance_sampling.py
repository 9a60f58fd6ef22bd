"""Drawing the documents that read most like a target, by importance resampling.

Every document has features: its runs of one to three words, hashed into
buckets.  The features of all documents and those of the target texts are counted
once.  A bucket gains a document the log-ratio of its frequency in the target
over that in the corpus, and a document weighs the sum over its features.  Adding
Gumbel noise and keeping the highest sums draws documents without replacement,
each with a probability in proportion to the exponential of its weight.  The noise
comes from a hash of doc_id, so that a rerun draws the same documents.

Only the counts of the buckets, of a fixed number, reach Spark's driver.  Ranks
follow from the sizes of the sorted parts before a document's own.

Defined cases: null and empty texts have no features, weigh 0 and are not drawn;
documents without a doc_id share one noise; repeated rows have equal scores and
ranks of their own; very long texts are read whole; without target texts
all buckets count as equally frequent there; an empty table gives no rows; other
columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.llm.crc_words import word_runs
from lanerates.llm.hashing import delimited
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 3
MIN_WORDS = 20
#: Percent of the documents with enough words that are drawn.
PERCENT = 5
SEED = 42


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many features of all texts of ``documents`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, runs in word_runs(batch["text"], LONGEST):
                for _, crc in runs:
                    total += np.bincount(crc % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = documents.select(delimited("text").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: the log-ratio of smoothed frequencies in thousandths, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(documents: DataFrame, gained: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and ``weight`` of every document (doc_id, text)."""
    shared = documents.sparkSession.sparkContext.broadcast(gained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, runs in word_runs(batch["text"], LONGEST):
                features, weight = np.zeros(len(words), dtype=np.int64), np.zeros(len(words))
                for row, crc in runs:
                    features += np.bincount(row, minlength=len(words))
                    weight += np.bincount(row, shared.value[crc % BUCKETS], len(words))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(words)), pa.array(words), pa.array(features), pa.array(weight.astype(np.int64))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", delimited("text").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long"))


def _ranked(scored: DataFrame, min_words: int, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the drawn documents: sorted over all tasks, then counted by stored part."""
    enough = F.col("n_words") >= min_words
    ordered = cut_lineage(scored.withColumn("enough", enough).orderBy(F.col("enough").desc(), F.col("score").desc(), "doc_id"))
    # The id holds a row's part and, in the lower 33 bits, its place there.
    placed = ordered.withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("enough").alias("able"))
             .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"), F.sum("able").over(Window.partitionBy()).alias("able")))
    rank = F.col("earlier") + F.col("id").bitwiseAND((1 << 33) - 1) + 1
    # One row for each part of the sort, however many documents there are.
    return placed.join(F.broadcast(parts), "part").withColumn("rank", F.when(rank <= F.floor(percent * F.col("able") / 100), rank))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Score ``documents`` (doc_id, text) by their likeness to ``target`` (text) and draw ``percent`` of them.

    Columns: doc_id; n_words; n_features; weight; score, the weight with its
    noise; and rank, 1 for the highest score and null for documents not drawn.
    """
    weighed = weigh(documents, gains(bucket_counts(documents), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    # Stored, since a sort over all tasks first reads its input for the bounds of its parts.
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    return _ranked(scored, min_words, percent).select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents of the documents table that read most like the benchmark table."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
