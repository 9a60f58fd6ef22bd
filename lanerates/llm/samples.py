"""Choosing the labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's decimal digits, modulo ``folds``."""
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """At most ``rows`` documents with their ``label``, spread evenly by a hash of doc_id.

    Only labels for which ``usable`` holds are taken.  The chosen ids are so few
    that they are sent to the documents, whose texts are not shuffled.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
              .dropDuplicates(["labelled_id"])
              .join(documents.select(F.col("doc_id").alias("present_id")), F.col("labelled_id") == F.col("present_id"), "left_semi")
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "text", "label"))
