"""Workbooks that were uploaded more than once.

Uploads with the same file name, branch and period are versions of one
workbook.  Counting the trips of each version would count them twice, so
:func:`latest_bids` keeps those of the last one, and :func:`duplicate_uploads`
shows how much a version repeats of the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanerates.operators.cleaning import normalize_missing
from lanerates.operators.lookup import join_lookup

#: What versions of one workbook have in common.
VERSION_KEY = ["file_name", "branch", "period_start", "period_end"]


def duplicate_uploads(bids: DataFrame, workbooks: DataFrame) -> DataFrame:
    """For each upload but a workbook's first, how many rows it repeats of the upload before.

    A row matches at most one other, so content that occurs a times before and
    b times now counts min(a, b).  Missing values match each other.
    """
    in_order = Window.partitionBy(*VERSION_KEY).orderBy("uploaded_at", "file_id")
    uploads = workbooks.select("file_id", F.lag("file_id").over(in_order).alias("previous_file_id"),
                               F.lead("file_id").over(in_order).alias("next_file_id"))
    versions = uploads.where("previous_file_id is not null or next_file_id is not null")

    content = [c for c in bids.columns if c != "file_id"]
    rows = join_lookup(normalize_missing(bids), versions, "file_id")
    # A row counts for its own upload and, as an earlier one, for the upload after it.
    sides = F.array(F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("upload"),
                             F.lit(1).alias("now"), F.lit(0).alias("before")),
                    F.struct(F.col("next_file_id").alias("upload"), F.lit(0).alias("now"), F.lit(1).alias("before")))
    counts = (rows.select(*content, F.inline(sides)).where("upload is not null").groupBy("upload", *content)
              .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    totals = counts.groupBy(F.col("upload").alias("file_id")).agg(
        F.sum("now").alias("bids"), F.sum("before").alias("previous_bids"),
        F.sum(F.least("now", "before")).alias("repeated_bids"))
    return (uploads.where("previous_file_id is not null").select("file_id", "previous_file_id")
            .join(totals, "file_id", "left").na.fill(0, ["bids", "previous_bids", "repeated_bids"]))


def latest_bids(bids: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Each trip once: bids of the latest version of every workbook, without exact repeats.

    Only versions that have bids count.  Bids of files that the manifest
    doesn't list stay.  NaN becomes null.
    """
    filled = workbooks.join(bids.select("file_id").distinct(), "file_id", "left_semi")
    latest_first = Window.partitionBy(*VERSION_KEY).orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    replaced = (filled.select("file_id", F.row_number().over(latest_first).alias("version"))
                .where("version > 1").select("file_id"))
    return join_lookup(normalize_missing(bids), replaced, "file_id", "left_anti").select(*bids.columns).distinct()
