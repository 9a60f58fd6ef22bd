"""Data-quality profile and the data-explorer preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_profile(df: DataFrame) -> DataFrame:
    """Percent of null values per column, highest first (ties by name).

    One aggregate counts the nulls of every column in a single scan; the
    result is unpivoted into one row per column.
    """
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                      for i, c in enumerate(names)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("missing"))
             for i, c in enumerate(names)]
    long = counts.select("__rows", F.inline(F.array(*cells)))
    pct = F.try_divide(F.col("missing") * 100.0, F.col("__rows").cast("double"))
    w = Window.orderBy(F.desc_nulls_last("missing_pct"), F.asc("column_name"))
    return (long.select("column_name", pct.alias("missing_pct"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "column_name", "missing_pct"))


def preview_earliest(df: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` earliest rows by time (null times last), then bid and file id.

    ``orderBy().limit()`` runs as a per-partition top-n with one small merge;
    the table itself is never sorted.
    """
    order = [F.col("ts").asc_nulls_last(), F.col("bid_id").asc(), F.col("file_id").asc()]
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       *df.columns)
