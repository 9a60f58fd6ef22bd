"""Correlation and distance effects.

All pairs of the five numeric columns come from one pass over the rows:
each pair's ``regr_*`` sums skip rows where either side is null, so every
pair uses its own complete rows, as a pairwise-complete correlation matrix
does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanerates.functions.stats import ols_intercept, ols_slope, pearson

#: Numeric columns of the correlation matrix, in display order.
CORRELATION_COLUMNS = ["km", "rate", "l1_bid", "l2_bid", "l3_bid"]


def select_available(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The listed columns that exist in ``df``, in the listed order."""
    present = set(df.columns)
    return [c for c in columns if c in present]


def correlation_matrix(clean: DataFrame,
                       columns: Sequence[str] = tuple(CORRELATION_COLUMNS)) -> DataFrame:
    """Pearson r for every ordered pair of the available columns, long form.

    Null where a pair has fewer than two complete rows or either side is
    constant over them.  Each row is unpivoted into its unordered column
    pairs and one small aggregate runs per pair, which keeps the generated
    code compact however many columns there are; only one partial aggregate
    per pair and task is shuffled.  The symmetric half is mirrored after.
    """
    cols = select_available(clean, columns)
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
             for i, a in enumerate(cols) for b in cols[i:]]
    long = clean.select(F.inline(F.array(*pairs)))
    per_pair = long.groupBy("col_a", "col_b").agg(pearson("x", "y").alias("r"))
    same = F.array(F.struct("col_a", "col_b", "r"))
    both = F.array(F.struct("col_a", "col_b", "r"),
                   F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"))
    return per_pair.select(F.inline(F.when(F.col("col_a") == F.col("col_b"), same)
                                    .otherwise(both)))


def distance_correlation(clean: DataFrame, x: str = "km", y: str = "rate") -> DataFrame:
    """Rows with both values and their Pearson r."""
    return clean.agg(F.regr_count(y, x).alias("n"), pearson(x, y).alias("r"))


def distance_slope(clean: DataFrame, x: str = "km", y: str = "rate") -> DataFrame:
    """Least-squares rupees per 100 km and the intercept of rate on distance."""
    return clean.agg((ols_slope(y, x) * 100).alias("per_100km"),
                     ols_intercept(y, x).alias("intercept"))
