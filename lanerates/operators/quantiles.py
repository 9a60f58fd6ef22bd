"""Exact, interpolated quantiles that stay balanced when one key is huge.

A quantile needs the order statistics around position ``q * (n - 1)``.  They
are found from a value histogram rather than from every row:

1. ``groupBy(*keys, value).count()`` -- map-side combined, and shuffled by
   key *and* value, so a key holding a third of all rows still spreads over
   every reducer;
2. a running count over each key's distinct values, in value order (one
   window partition per key, as large as that key's distinct values);
3. the value at rank ``r`` is the smallest value whose running count exceeds
   ``r``; the quantile interpolates linearly between the two ranks around
   the position, as Spark's ``percentile`` and SQL's ``quantile_cont`` do.

Memory per key is bounded by its distinct values (few for rupee rates and
kilometre counts); :func:`lanerates.functions.stats.approx_median` is the
fixed-size alternative for columns with unbounded distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_table(df: DataFrame, value: str, quantiles: Mapping[str, float],
                   by: Sequence[str] = (), count_name: str | None = None,
                   weight: str | None = None) -> DataFrame:
    """One row per key with the exact ``quantiles`` of ``value`` (nulls ignored).

    ``quantiles`` maps output column names to fractions in ``[0, 1]``.  With
    ``count_name`` the number of non-null values is returned as well.  Keys
    without any non-null value are absent; without keys there is always one
    row (nulls for empty input).  ``weight`` names a column that tells how
    many values each row stands for, if not one.
    """
    keys = list(by)
    hist = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v"))
            .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__c")))
    part = Window.partitionBy(*keys)
    running = part.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("__cum", F.sum("__c").over(running))
              .withColumn("__n", F.sum("__c").over(part)))
    n, cum, v = F.col("__n"), F.col("__cum"), F.col("__v")
    aggs: list[Column] = [F.first("__n").alias("__n")]
    for name, q in quantiles.items():
        pos = (n - 1) * F.lit(float(q))
        aggs.append(F.min(F.when(cum > F.floor(pos), v)).alias(f"__lo_{name}"))
        aggs.append(F.min(F.when(cum > F.ceil(pos), v)).alias(f"__hi_{name}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"__w_{name}"))
    grouped = ranked.groupBy(*keys).agg(*aggs) if keys else ranked.agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in quantiles:
        lo, hi, w = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__w_{name}")
        out.append(F.when(w == 0, lo).otherwise(lo + w * (hi - lo)).cast("double").alias(name))
    if count_name:
        out.append(F.col("__n").cast("long").alias(count_name))
    return grouped.select(*out)


def median_table(df: DataFrame, value: str, name: str, by: Sequence[str] = (),
                 count_name: str | None = None) -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values when even)."""
    return quantile_table(df, value, {name: 0.5}, by, count_name)
